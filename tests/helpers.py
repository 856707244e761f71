"""Builders of small raw export tables for tests."""

from __future__ import annotations

import datetime as dt

from viewtrail import schemas
from viewtrail.sources.raw import RawExports

T0 = dt.datetime(2021, 1, 1, 12, 0, 0)


def raw_exports(spark, exports=None, watch=None, search=None, pages=None, subs=None, lengths=None):
    """RawExports from Python rows. ``exports`` rows are
    (export_id, account_id, exported_at[, encoding]); the others follow the
    raw table columns."""
    exports = exports or [(1, "acct", T0)]
    ex_rows = [(e[0], e[1], e[2], e[3] if len(e) > 3 else "UTF-8", f"export-{e[0]}.zip",
                list(schemas.EXPORT_FILES)) for e in exports]
    return RawExports(
        exports=spark.createDataFrame(ex_rows, schemas.EXPORTS),
        watch_records=spark.createDataFrame(watch or [], schemas.HISTORY_RECORDS),
        search_records=spark.createDataFrame(search or [], schemas.HISTORY_RECORDS),
        comment_pages=spark.createDataFrame(pages or [], schemas.COMMENT_PAGES),
        subscription_files=spark.createDataFrame(subs or [], schemas.SUBSCRIPTION_FILES),
        video_lengths=spark.createDataFrame(lengths or [], schemas.VIDEO_LENGTHS),
    )


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
