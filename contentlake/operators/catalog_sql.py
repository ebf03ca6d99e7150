"""Reference SQL (DuckDB dialect) for the catalog views, listings, lookups and field jobs.

Each constant is a complete query over the tables registered as views under their own names,
written from the jobs' definitions independently of the Spark code; the tests run both and compare.
"""

# Live tags per article: link and tag both not deleted, each tag once, ordered by tag id.
LIVE_TAG_ARRAYS_CTE = """
live_tag_arrays AS (
  SELECT topic_id,
         list(tag_id ORDER BY tag_id) AS tag_ids,
         list(name ORDER BY tag_id) AS tag_names
  FROM (SELECT DISTINCT tt.topic_id, t.id AS tag_id, t.name
        FROM topic_tag tt JOIN tag t ON tt.tag_id = t.id
        WHERE NOT tt.is_del AND NOT t.is_del)
  GROUP BY topic_id
)"""

# Published: live article, live series, content row present.
PUBLISHED_CTE = """
published AS (
  SELECT tp.*, s.slug AS subject_slug, s.name AS subject_name
  FROM topic tp JOIN subject s ON tp.subject_id = s.id
  WHERE NOT tp.is_del AND NOT s.is_del
    AND EXISTS (SELECT 1 FROM topic_content c WHERE c.topic_id = tp.id)
)"""

LISTING_CTE = f"""
{LIVE_TAG_ARRAYS_CTE},
{PUBLISHED_CTE},
listing AS (
  SELECT p.id, p.title, p.slug, p.subject_slug, p.subject_name, a.tag_names, p.summary
  FROM published p LEFT JOIN live_tag_arrays a ON a.topic_id = p.id
)"""

TOPIC_TAG_ARRAYS_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE}
SELECT topic_id, tag_ids, tag_names FROM live_tag_arrays
"""

TOPIC_SUBJECT_LIST_SQL = """
SELECT tp.id, tp.title, tp.slug, tp.subject_id, s.name AS subject_name, s.slug AS subject_slug,
       tp.is_del, s.is_del AS subject_is_del
FROM topic tp JOIN subject s ON tp.subject_id = s.id
"""

TOPIC_LIST_WITH_TAGS_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE}
SELECT tp.id, tp.title, tp.slug, tp.subject_id, s.name AS subject_name, s.slug AS subject_slug,
       tp.is_del, s.is_del AS subject_is_del, a.tag_ids, a.tag_names
FROM topic tp JOIN subject s ON tp.subject_id = s.id
LEFT JOIN live_tag_arrays a ON a.topic_id = tp.id
"""

TOPIC_EDIT_VIEW_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE}
SELECT tp.id, tp.title, tp.subject_id, tp.slug, tp.summary, tp.author, tp.src, c.md, a.tag_names
FROM topic tp JOIN topic_content c ON c.topic_id = tp.id
LEFT JOIN live_tag_arrays a ON a.topic_id = tp.id
"""

PUBLISHED_TOPICS_SQL = f"""
WITH {LISTING_CTE}
SELECT id, title, slug, subject_slug, subject_name, tag_names, summary FROM listing
"""

PUBLISHED_EXCERPTS_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE}, {PUBLISHED_CTE}
SELECT p.id, p.title, p.slug, p.subject_slug, p.subject_name, a.tag_names,
       substring(c.md, 1, 200) AS summary
FROM published p JOIN topic_content c ON c.topic_id = p.id
LEFT JOIN live_tag_arrays a ON a.topic_id = p.id
"""

TOPIC_DETAIL_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE}, {PUBLISHED_CTE}
SELECT p.id, p.title, p.subject_id, p.slug, p.author, p.src, c.html, a.tag_names,
       p.subject_slug, p.dateline, p.hit, p.subject_name
FROM published p JOIN topic_content c ON c.topic_id = p.id
LEFT JOIN live_tag_arrays a ON a.topic_id = p.id
"""


def _page(rows_sql: str, order: str, page: int = 0, size: int = 30) -> str:
    """Page ``page`` of ``rows_sql`` in ``order``, with position and totals."""
    return f"""
WITH r AS ({rows_sql}),
n AS (SELECT count(*) AS total_records FROM r),
ranked AS (SELECT r.*, row_number() OVER (ORDER BY {order}) AS _rn FROM r)
SELECT ranked.* EXCLUDE (_rn), CAST(_rn - {page * size} AS INTEGER) AS pos, n.total_records,
       CAST(ceil(n.total_records / {size}.0) AS BIGINT) AS total_pages
FROM ranked, n
WHERE _rn > {page * size} AND _rn <= {(page + 1) * size}
"""


TOPIC_FEED_SQL = _page(
    f"WITH {LISTING_CTE} SELECT id, title, slug, subject_slug, subject_name, summary, tag_names FROM listing", "id DESC"
)

SUBJECT_INDEX_SQL = _page("SELECT id, name, slug, summary, is_del FROM subject WHERE NOT is_del", "id DESC")

SUBJECT_OPTIONS_SQL = """
SELECT id, name, slug, is_del, CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS pos
FROM subject WHERE NOT is_del
"""

TAG_INDEX_SQL = """
SELECT id, name, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS pos
FROM tag WHERE NOT is_del ORDER BY id LIMIT 255
"""

# Default search parameters: keyword '', live rows, first page.
SUBJECT_SEARCH_SQL = _page("SELECT id, name, slug, is_del FROM subject WHERE is_del = false AND name LIKE '%%' ESCAPE '\\'", "id DESC")
TAG_SEARCH_SQL = _page("SELECT id, name, is_del FROM tag WHERE is_del = false AND name ILIKE '%%' ESCAPE '\\'", "id DESC")
ADMIN_SEARCH_SQL = _page(
    "SELECT id, username, is_sys, is_del FROM admin_account WHERE is_del = false AND username ILIKE '%%' ESCAPE '\\'",
    "id DESC",
)
TOPIC_SEARCH_SQL = _page(
    """SELECT tp.id, tp.title, tp.slug, tp.subject_id, s.name AS subject_name, s.slug AS subject_slug, tp.is_del
       FROM topic tp JOIN subject s ON tp.subject_id = s.id
       WHERE NOT s.is_del AND tp.is_del = false
         AND (tp.title LIKE '%%' ESCAPE '\\' OR s.name LIKE '%%' ESCAPE '\\')""",
    "id DESC",
)

# Default listing parameters: series 'systems-programming', tag 'async', first page.
TOPICS_BY_SUBJECT_SQL = _page(
    f"""WITH {LISTING_CTE}
        SELECT id, title, slug, subject_slug, subject_name, summary, tag_names FROM listing
        WHERE subject_slug = 'systems-programming'""",
    "id ASC",
)
TOPICS_BY_TAG_SQL = _page(
    f"""WITH {LISTING_CTE}
        SELECT id, title, slug, subject_slug, subject_name, summary, tag_names FROM listing
        WHERE list_contains(tag_names, 'async')
          AND EXISTS (SELECT 1 FROM tag WHERE name = 'async' AND NOT is_del)""",
    "id ASC",
)

MEMBERSHIPS_CTE = f"""
{LISTING_CTE},
members AS (
  SELECT 'subject' AS kind, subject_slug AS group_name, id FROM listing
  UNION ALL
  SELECT DISTINCT 'tag' AS kind, t.name AS group_name, tt.topic_id AS id
  FROM topic_tag tt JOIN tag t ON tt.tag_id = t.id
  WHERE NOT tt.is_del AND NOT t.is_del AND tt.topic_id IN (SELECT id FROM listing)
)"""

PAGE_MANIFEST_SQL = f"""
WITH {MEMBERSHIPS_CTE},
ranked AS (
  SELECT kind, group_name, id,
         row_number() OVER (PARTITION BY kind, group_name ORDER BY id) AS rn,
         count(*) OVER (PARTITION BY kind, group_name) AS total_records
  FROM members
)
SELECT kind, group_name, id, CAST((rn - 1) // 30 AS INTEGER) AS page, CAST((rn - 1) % 30 + 1 AS INTEGER) AS pos,
       total_records, CAST(ceil(total_records / 30.0) AS BIGINT) AS total_pages
FROM ranked
"""

FILTERED_COUNT_SQL = f"""
WITH {MEMBERSHIPS_CTE}
SELECT 'subject' AS scope, s.slug AS name,
       (SELECT count(*) FROM members m WHERE m.kind = 'subject' AND m.group_name = s.slug) AS n
FROM (SELECT DISTINCT slug FROM subject WHERE NOT is_del) s
UNION ALL
SELECT 'tag', t.name, (SELECT count(*) FROM members m WHERE m.kind = 'tag' AND m.group_name = t.name)
FROM (SELECT DISTINCT name FROM tag WHERE NOT is_del) t
UNION ALL SELECT 'table', 'subject', (SELECT count(*) FROM subject WHERE NOT is_del)
UNION ALL SELECT 'table', 'tag', (SELECT count(*) FROM tag WHERE NOT is_del)
UNION ALL SELECT 'table', 'admin_account', (SELECT count(*) FROM admin_account WHERE NOT is_del)
UNION ALL SELECT 'table', 'topic', (SELECT count(*) FROM topic WHERE NOT is_del)
"""

PERMALINKS_SQL = f"""
WITH {LISTING_CTE}
SELECT 'topic' AS kind, CAST(id AS BIGINT) AS ref_id, '/topic/' || subject_slug || '/' || slug AS path FROM listing
UNION ALL
SELECT 'subject', CAST(id AS BIGINT), '/subject/' || slug FROM subject WHERE NOT is_del
UNION ALL
SELECT 'tag', CAST(id AS BIGINT), '/tag/' || name FROM tag WHERE NOT is_del
"""

SUBJECT_LOOKUP_SQL = """
WITH keys AS (SELECT DISTINCT subject_slug FROM view_events WHERE subject_slug IS NOT NULL)
SELECT k.subject_slug, s.id IS NOT NULL AS found, s.id, s.name, s.summary
FROM keys k LEFT JOIN (SELECT * FROM subject WHERE NOT is_del) s ON s.slug = k.subject_slug
"""

TAG_LOOKUP_SQL = """
WITH requests AS (SELECT DISTINCT ON (seq) * FROM topic_changes),
pieces AS (
  SELECT DISTINCT unnest(string_split(tags, ',')) AS name FROM requests WHERE tags IS NOT NULL AND tags <> ''
)
SELECT p.name, t.id IS NOT NULL AS found, t.id
FROM pieces p LEFT JOIN (SELECT * FROM tag WHERE NOT is_del) t ON t.name = p.name
"""

ADMIN_LOOKUP_SQL = """
WITH keys AS (SELECT DISTINCT username FROM admin_requests WHERE username IS NOT NULL)
SELECT k.username, a.id IS NOT NULL AS found, a.id, a.is_sys
FROM keys k LEFT JOIN (SELECT * FROM admin_account WHERE NOT is_del) a ON a.username = k.username
"""

TOPIC_EDIT_LOOKUP_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE},
edit AS (
  SELECT tp.id, tp.title, tp.subject_id, tp.slug, tp.summary, tp.author, tp.src, c.md, a.tag_names
  FROM topic tp JOIN topic_content c ON c.topic_id = tp.id
  LEFT JOIN live_tag_arrays a ON a.topic_id = tp.id
),
keys AS (SELECT DISTINCT id FROM topic_changes WHERE op = 'update' AND id IS NOT NULL)
SELECT k.id, e.id IS NOT NULL AS found, e.title, e.subject_id, e.slug, e.summary, e.author, e.src, e.md, e.tag_names
FROM keys k LEFT JOIN edit e ON e.id = k.id
"""

TOPIC_DETAIL_LOOKUP_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE}, {PUBLISHED_CTE},
detail AS (
  SELECT p.id, p.title, p.author, p.src, c.html, a.tag_names, p.dateline, p.hit, p.subject_name,
         p.subject_slug, p.slug
  FROM published p JOIN topic_content c ON c.topic_id = p.id
  LEFT JOIN live_tag_arrays a ON a.topic_id = p.id
),
keys AS (SELECT DISTINCT subject_slug, slug FROM view_events WHERE subject_slug IS NOT NULL AND slug IS NOT NULL)
SELECT k.subject_slug, k.slug, d.id IS NOT NULL AS found, d.id, d.title, d.author, d.src, d.html,
       d.tag_names, d.dateline, d.hit, d.subject_name
FROM keys k LEFT JOIN detail d ON d.subject_slug = k.subject_slug AND d.slug = k.slug
"""

KEY_EXISTS_SQL = """
WITH requests AS (SELECT DISTINCT ON (seq) * FROM catalog_changes),
candidates AS (
  SELECT seq, entity, slug AS value, target_id, op FROM requests
  WHERE entity = 'subject' AND slug IS NOT NULL AND op IN ('create', 'update')
  UNION ALL
  SELECT seq, entity, name, target_id, op FROM requests
  WHERE entity = 'tag' AND name IS NOT NULL AND op IN ('create', 'update')
)
SELECT seq, entity, value,
       CASE WHEN entity = 'subject' THEN EXISTS (
              SELECT 1 FROM subject s WHERE s.slug = c.value
                AND (c.op = 'create' OR s.id IS DISTINCT FROM c.target_id))
            ELSE EXISTS (
              SELECT 1 FROM tag t WHERE t.name = c.value
                AND (c.op = 'create' OR t.id IS DISTINCT FROM c.target_id))
       END AS taken
FROM candidates c
"""

TABLE_SCAN_SQL = """
SELECT id, title, subject_id, dateline FROM topic WHERE NOT is_del AND subject_id <= 20
"""

TAGS_SPLIT_SQL = """
WITH requests AS (SELECT DISTINCT ON (seq) seq, tags FROM topic_changes)
SELECT seq, CAST(generate_subscripts(string_split(tags, ','), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(tags, ',')) AS name
FROM requests WHERE tags IS NOT NULL AND tags <> ''
"""

TAGS_JOIN_SQL = f"""
WITH {LIVE_TAG_ARRAYS_CTE}
SELECT tp.id, coalesce(array_to_string(a.tag_names, ','), '') AS tags
FROM topic tp LEFT JOIN live_tag_arrays a ON a.topic_id = tp.id
"""

DATELINE_FORMAT_SQL = """
SELECT id, strftime(timezone('Asia/Shanghai', to_timestamp(dateline)), '%Y/%m/%d %H:%M:%S') AS dateline_text
FROM topic
"""

TARGET_LOOKUP_SQL = """
WITH held AS (
  SELECT 'subject' AS entity, id, slug AS current_key, is_del FROM subject
  UNION ALL SELECT 'tag', id, name, is_del FROM tag
  UNION ALL SELECT 'admin', id, username, is_del FROM admin_account
  UNION ALL SELECT 'topic', id, slug, is_del FROM topic
)
SELECT k.entity, k.target_id AS id, h.id IS NOT NULL AS found, h.current_key, h.is_del
FROM (SELECT DISTINCT entity, target_id FROM catalog_changes WHERE target_id IS NOT NULL) k
LEFT JOIN held h ON h.entity = k.entity AND h.id = k.target_id
"""

TAG_COOCCURRENCE_SQL = f"""
WITH {PUBLISHED_CTE},
carried AS (
  SELECT DISTINCT p.id AS topic_id, t.id AS tag_id, t.name
  FROM published p JOIN topic_tag l ON l.topic_id = p.id JOIN tag t ON t.id = l.tag_id
  WHERE NOT l.is_del AND NOT t.is_del
)
SELECT a.tag_id AS tag_a, a.name AS name_a, b.tag_id AS tag_b, b.name AS name_b, count(*) AS articles
FROM carried a JOIN carried b ON a.topic_id = b.topic_id AND a.tag_id < b.tag_id
GROUP BY ALL
"""
