"""DuckDB reference query for page change detection. HTML queries are tested against a parser."""

CHANGED_PAGES = """
    WITH newest AS (
        SELECT url, fetch_id, last_modified FROM page_snapshots WHERE status = 200
        QUALIFY row_number() OVER (
            PARTITION BY url ORDER BY last_modified DESC NULLS LAST, fetch_id DESC) = 1)
    SELECT n.*, s.last_modified AS marker
    FROM newest n LEFT JOIN page_state s USING (url)
    WHERE s.last_modified IS NULL OR n.last_modified IS NULL OR s.last_modified < n.last_modified"""
