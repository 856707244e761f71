-- Normalised queries reached by two or more raw texts.
WITH s AS (SELECT account_id, search_query,
             regexp_replace(regexp_replace(lower(search_query), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS normal_query
           FROM search_history)
SELECT normal_query, list_sort(list(DISTINCT search_query)) AS variants, count(*) AS searches,
       count(DISTINCT account_id) AS accounts
FROM s GROUP BY normal_query HAVING count(DISTINCT search_query) >= 2
