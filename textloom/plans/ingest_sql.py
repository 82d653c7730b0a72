"""DuckDB statements that state what the export job returns."""

SMOKE_CSV_EXPORT = """
SELECT (row_number() OVER (ORDER BY ids NULLS FIRST, sentiment NULLS FIRST, date NULLS FIRST, flag NULLS FIRST,
                                     "user" NULLS FIRST, text NULLS FIRST) - 1)::BIGINT AS index,
       sentiment, ids, date, flag, "user", text
FROM tweets
QUALIFY index < 1000
"""
