"""Reference SQL (DuckDB dialect) for the view-log, redemption and session jobs.

Each constant is a complete query over the tables registered as views under their own names,
written from the jobs' definitions independently of the Spark code; the tests run both and compare.
Timestamps are returned as UTC wall-clock values.
"""

from contentlake.operators.catalog_sql import PUBLISHED_CTE

COUNTED_CTE = f"""
{PUBLISHED_CTE},
views AS (SELECT DISTINCT ON (event_id) * FROM view_events),
counted AS (
  SELECT v.event_id, v.ts, p.id, p.hit
  FROM views v JOIN published p ON p.subject_slug = v.subject_slug AND p.slug = v.slug
)"""

HIT_COUNTS_SQL = f"""
WITH {COUNTED_CTE},
per AS (SELECT id, count(*) AS views FROM counted GROUP BY id)
SELECT t.id, t.hit AS old_hit, coalesce(per.views, 0) AS views, CAST(t.hit AS BIGINT) + coalesce(per.views, 0) AS hit
FROM topic t LEFT JOIN per ON per.id = t.id
"""

HIT_DISPLAY_SQL = f"""
WITH {COUNTED_CTE}
SELECT event_id, id, CAST(hit AS BIGINT) + row_number() OVER (PARTITION BY id ORDER BY ts, event_id) AS shown_hit
FROM counted
"""

DAILY_VIEWS_SQL = f"""
WITH {COUNTED_CTE}
SELECT id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS views FROM counted GROUP BY ALL
"""

TRENDING_TOPICS_SQL = f"""
WITH {COUNTED_CTE},
daily AS (SELECT id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS views FROM counted GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, id) AS rank FROM daily)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.id, t.title, r.views
FROM ranked r JOIN topic t ON t.id = r.id WHERE r.rank <= 10
"""

TAG_VIEWS_SQL = f"""
WITH {COUNTED_CTE},
per AS (SELECT id, count(*) AS views FROM counted GROUP BY id),
links AS (
  SELECT DISTINCT tt.topic_id AS id, t.id AS tag_id, t.name
  FROM topic_tag tt JOIN tag t ON t.id = tt.tag_id
  WHERE NOT tt.is_del AND NOT t.is_del AND tt.topic_id IN (SELECT id FROM published)
)
SELECT l.tag_id, l.name, count(*) AS articles, CAST(coalesce(sum(per.views), 0) AS BIGINT) AS views
FROM links l LEFT JOIN per ON per.id = l.id GROUP BY l.tag_id, l.name
"""

SUBJECT_VIEWS_SQL = f"""
WITH {COUNTED_CTE},
per AS (SELECT id, count(*) AS views FROM counted GROUP BY id)
SELECT s.id AS subject_id, s.slug,
       count(p.id) AS articles,
       CAST(coalesce(sum(p.hit), 0) AS BIGINT) AS stored_hits,
       CAST(coalesce(sum(per.views), 0) AS BIGINT) AS views
FROM subject s LEFT JOIN published p ON p.subject_id = s.id LEFT JOIN per ON per.id = p.id
WHERE NOT s.is_del
GROUP BY s.id, s.slug
"""

LATE_VIEW_REPORT_SQL = """
WITH views AS (SELECT DISTINCT ON (event_id) event_id, ts FROM view_events),
marked AS (
  SELECT event_id, ts,
         max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM views
),
delays AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
         greatest(coalesce(epoch_us(prior) - epoch_us(ts), 0), 0) AS d
  FROM marked
)
SELECT day, count(*) AS views,
       count(*) FILTER (WHERE d > 3600000000) AS late_1h,
       count(*) FILTER (WHERE d > 21600000000) AS late_6h,
       CAST(max(d) // 1000000 AS BIGINT) AS max_delay_s
FROM delays GROUP BY day
"""

REDEEM_BLOCKS_SQL = """
WITH requests AS (SELECT DISTINCT ON (seq) * FROM redeem_requests),
asks AS (
  SELECT seq, ts, verified, unnest(string_split(tokens, ',')) AS token,
         generate_subscripts(string_split(tokens, ','), 1) AS piece
  FROM requests
),
in_time AS (
  SELECT a.token, a.ts, a.seq, a.piece
  FROM asks a JOIN hidden_blocks h ON h.token = a.token
  WHERE a.verified AND a.ts >= h.issued_at AND a.ts < h.issued_at + INTERVAL 1200 SECOND
),
first AS (SELECT token, arg_min(seq, (ts, seq, piece)) AS seq FROM in_time GROUP BY token)
SELECT f.seq, f.token, h.topic_id, h.pos, h.tag, h.content
FROM first f JOIN hidden_blocks h ON h.token = f.token
"""

REDEMPTION_RATES_SQL = f"""
WITH handed AS ({REDEEM_BLOCKS_SQL}),
issued AS (SELECT topic_id, count(*) AS issued FROM hidden_blocks GROUP BY topic_id),
redeemed AS (SELECT topic_id, count(*) AS redeemed FROM handed GROUP BY topic_id)
SELECT i.topic_id, i.issued, coalesce(r.redeemed, 0) AS redeemed, i.issued - coalesce(r.redeemed, 0) AS expired
FROM issued i LEFT JOIN redeemed r ON r.topic_id = i.topic_id
"""

# The session cookie: first ';'-item with exactly one '=' whose trimmed name is 'site_session'.
COOKIE_CTE = """
requests AS (SELECT DISTINCT ON (seq) * FROM admin_requests),
items AS (
  SELECT seq, item, idx FROM (
    SELECT seq, unnest(string_split(cookie, ';')) AS item,
           generate_subscripts(string_split(cookie, ';'), 1) AS idx
    FROM requests WHERE cookie IS NOT NULL)
),
named AS (
  SELECT seq, idx,
         regexp_replace(split_part(item, '=', 1), '^[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS name,
         regexp_replace(split_part(item, '=', 2), '^[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS value
  FROM items WHERE length(item) - length(replace(item, '=', '')) = 1
),
tokens AS (
  SELECT r.seq, (SELECT value FROM named n WHERE n.seq = r.seq AND n.name = 'site_session' ORDER BY idx LIMIT 1) AS token
  FROM requests r
)"""

COOKIE_VALUE_SQL = f"""
WITH {COOKIE_CTE}
SELECT seq, token FROM tokens
"""

SESSION_AUDIT_SQL = f"""
WITH {COOKIE_CTE},
rows AS (SELECT r.*, t.token FROM requests r JOIN tokens t ON t.seq = r.seq),
logins AS (SELECT issued_token AS token, ts AS login_ts FROM rows WHERE path = '/login' AND issued_token IS NOT NULL),
logouts AS (SELECT token, ts AS logout_ts FROM rows WHERE path = '/logout' AND token IS NOT NULL AND token <> ''),
audited AS (
  SELECT a.seq, a.ts, a.path, a.token,
         (SELECT max(l.login_ts) FROM logins l WHERE l.token = a.token AND l.login_ts <= a.ts) AS login_ts
  FROM rows a WHERE starts_with(a.path, '/admin')
)
SELECT seq, timezone('UTC', ts) AS ts, path, token,
       CASE WHEN token IS NULL OR token = '' THEN 'no_cookie'
            WHEN login_ts IS NULL THEN 'unknown'
            WHEN EXISTS (SELECT 1 FROM logouts o WHERE o.token = audited.token
                         AND o.logout_ts >= audited.login_ts AND o.logout_ts <= audited.ts) THEN 'logged_out'
            WHEN ts >= login_ts + INTERVAL 1200 SECOND THEN 'expired'
            ELSE 'valid' END AS status
FROM audited
"""

SESSION_SUMMARY_SQL = f"""
WITH audit AS ({SESSION_AUDIT_SQL}),
{COOKIE_CTE},
rows AS (SELECT r.*, t.token FROM requests r JOIN tokens t ON t.seq = r.seq),
logins AS (SELECT issued_token AS token, username, timezone('UTC', ts) AS login_ts FROM rows
           WHERE path = '/login' AND issued_token IS NOT NULL),
logouts AS (SELECT token, timezone('UTC', ts) AS logout_ts FROM rows WHERE path = '/logout' AND token IS NOT NULL AND token <> ''),
valid AS (
  SELECT a.token, a.ts,
         (SELECT max(l.login_ts) FROM logins l WHERE l.token = a.token AND l.login_ts <= a.ts) AS login_ts
  FROM audit a WHERE a.status = 'valid'
)
SELECT l.token, l.username, l.login_ts,
       (SELECT count(*) FROM valid v WHERE v.token = l.token AND v.login_ts = l.login_ts) AS valid_requests,
       (SELECT max(v.ts) FROM valid v WHERE v.token = l.token AND v.login_ts = l.login_ts) AS last_valid_ts,
       CASE WHEN EXISTS (SELECT 1 FROM logouts o WHERE o.token = l.token AND o.logout_ts >= l.login_ts
                         AND o.logout_ts < l.login_ts + INTERVAL 1200 SECOND) THEN 'logout' ELSE 'expiry' END AS ended
FROM logins l
"""

EXTRACT_BLOCKS_SQL = """
SELECT topic_id, CAST(generate_subscripts(m, 1) - 1 AS INTEGER) AS pos,
       regexp_extract(unnest(m), '(?s)^<(p|pre)>', 1) AS tag,
       regexp_extract(unnest(m), '(?s)^<(?:p|pre)>(.+)</(?:p|pre)>$', 1) AS content,
       CAST(octet_length(encode(regexp_extract(unnest(m), '(?s)^<(?:p|pre)>(.+)</(?:p|pre)>$', 1))) AS INTEGER) AS size
FROM (SELECT topic_id, regexp_extract_all(html, '(?s)<(?:p|pre)>.+?</(?:p|pre)>') AS m FROM topic_content)
"""

SAMPLE_BLOCKS_SQL = """
WITH counted AS (
  SELECT topic_id, len(regexp_extract_all(html, '(?s)<(?:p|pre)>.+?</(?:p|pre)>')) AS n FROM topic_content
),
positions AS (
  SELECT topic_id, n, unnest(range(n)) AS pos FROM counted WHERE n >= 2
),
ranked AS (
  SELECT topic_id, pos, n,
         row_number() OVER (PARTITION BY topic_id ORDER BY md5('0:' || topic_id || ':' || pos), pos) AS rank
  FROM positions
)
SELECT topic_id, CAST(rank AS INTEGER) AS rank, CAST(pos AS INTEGER) AS pos FROM ranked
WHERE rank <= CASE WHEN n <= 1 THEN 0 WHEN n <= 4 THEN 1 WHEN n <= 8 THEN 2 ELSE 3 END
"""

AUTHOR_VIEWS_SQL = f"""
WITH {COUNTED_CTE},
per AS (SELECT id, count(*) AS views FROM counted GROUP BY id),
a AS (SELECT p.author, p.id, CAST(p.hit AS BIGINT) AS hit, coalesce(per.views, 0) AS views
      FROM published p LEFT JOIN per ON per.id = p.id)
SELECT author, count(*) AS articles, CAST(sum(hit) AS BIGINT) AS stored_hits, CAST(sum(views) AS BIGINT) AS views,
       arg_min(id, (-views, id)) AS top_article
FROM a GROUP BY author
"""

ARTICLE_EDITORS_SQL = f"""
WITH audit AS ({SESSION_AUDIT_SQL}),
requests AS (SELECT DISTINCT ON (seq) * FROM admin_requests),
edits AS (
  SELECT TRY_CAST(regexp_extract(a.path, '^/admin/topic/edit/([0-9]+)$', 1) AS BIGINT) AS topic_id, a.ts, r.method,
         (SELECT l.username FROM requests l
          WHERE l.path = '/login' AND l.issued_token = a.token AND timezone('UTC', l.ts) <= a.ts
          ORDER BY l.ts DESC, l.seq DESC LIMIT 1) AS username
  FROM audit a JOIN requests r ON r.seq = a.seq
  WHERE a.status = 'valid' AND r.method IN ('GET', 'POST')
)
SELECT topic_id, username, count(*) FILTER (method = 'GET') AS opened, count(*) FILTER (method = 'POST') AS saved,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM edits WHERE topic_id IS NOT NULL GROUP BY topic_id, username
"""
