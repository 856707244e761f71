-- The hundred normalised queries used by the most distinct accounts.
SELECT normal_query, count(DISTINCT account_id) AS accounts, count(*) AS searches
FROM (SELECT account_id,
             regexp_replace(regexp_replace(lower(search_query), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')
               AS normal_query
      FROM search_history)
GROUP BY normal_query
ORDER BY accounts DESC, searches DESC, normal_query
LIMIT 100
