"""Reference SQL (DuckDB dialect) for the change-log jobs.

Each constant is a complete query over the tables registered as views under their own names,
written from the jobs' definitions independently of the Spark code; the tests run both and compare.
Lengths count characters; an excess made only of trailing spaces is allowed (``rtrim``).
"""

# One row per request; a text subject id counts when it is plain ASCII digits within INT range.
TOPIC_REQUESTS_CTE = """
req AS (
  SELECT *,
    CASE WHEN regexp_full_match(subject_id, '[0-9]+')
          AND (length(ltrim(subject_id, '0')) < 10
               OR (length(ltrim(subject_id, '0')) = 10 AND ltrim(subject_id, '0') <= '2147483647'))
         THEN CAST(subject_id AS BIGINT) END AS sid
  FROM (SELECT DISTINCT ON (seq) * FROM topic_changes)
)"""

CHANGE_INGEST_SQL = f"""
WITH {TOPIC_REQUESTS_CTE},
assessed AS (
  SELECT seq, op, sid,
    CASE WHEN op IS NULL OR op NOT IN ('create', 'update') THEN 'bad_op'
         WHEN subject_id IS NULL OR title IS NULL OR slug IS NULL OR summary IS NULL OR src IS NULL
              OR author IS NULL OR md IS NULL OR tags IS NULL OR (op = 'update' AND id IS NULL) THEN 'missing_field'
         WHEN sid IS NULL THEN 'bad_type' END AS reason
  FROM req
)
SELECT seq, op, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN CAST(sid AS INTEGER) END AS subject_id
FROM assessed
"""

QUARANTINE_CHANGES_SQL = f"""
WITH {TOPIC_REQUESTS_CTE},
topic_conflicts AS (SELECT seq FROM (SELECT DISTINCT * FROM topic_changes) GROUP BY seq HAVING count(*) > 1),
catalog_conflicts AS (SELECT seq FROM (SELECT DISTINCT * FROM catalog_changes) GROUP BY seq HAVING count(*) > 1),
topics AS (
  SELECT 'topic_changes' AS source, seq,
    CASE WHEN seq IN (SELECT seq FROM topic_conflicts) THEN 'conflicting_copies'
         WHEN op IS NULL OR op NOT IN ('create', 'update') THEN 'bad_op'
         WHEN subject_id IS NULL OR title IS NULL OR slug IS NULL OR summary IS NULL OR src IS NULL
              OR author IS NULL OR md IS NULL OR tags IS NULL OR (op = 'update' AND id IS NULL) THEN 'missing_field'
         WHEN sid IS NULL THEN 'bad_type' END AS reason
  FROM req
),
cat AS (SELECT DISTINCT ON (seq) * FROM catalog_changes),
catalog AS (
  SELECT 'catalog_changes' AS source, seq,
    CASE WHEN seq IN (SELECT seq FROM catalog_conflicts) THEN 'conflicting_copies'
         WHEN NOT ((entity IN ('subject', 'tag', 'admin') AND op IN ('create', 'update', 'delete', 'restore'))
                   OR (entity = 'topic' AND op IN ('delete', 'restore'))) OR entity IS NULL OR op IS NULL THEN 'bad_op'
         WHEN (op <> 'create' AND target_id IS NULL)
           OR (entity = 'tag' AND op IN ('create', 'update') AND name IS NULL)
           OR (entity = 'subject' AND op IN ('create', 'update') AND (name IS NULL OR slug IS NULL OR summary IS NULL))
           OR (entity = 'admin' AND op = 'create' AND (username IS NULL OR password IS NULL))
           OR (entity = 'admin' AND op = 'update' AND password IS NULL) THEN 'missing_field' END AS reason
  FROM cat
)
SELECT source, seq, reason IS NULL AS ok, reason FROM topics
UNION ALL
SELECT source, seq, reason IS NULL AS ok, reason FROM catalog
"""

ASSIGN_IDS_SQL = """
WITH creates AS (SELECT DISTINCT seq FROM catalog_changes WHERE entity = 'tag' AND op = 'create')
SELECT seq, CAST((SELECT coalesce(max(id), 0) FROM tag) + row_number() OVER (ORDER BY seq) AS INTEGER) AS id
FROM creates
"""

TAG_UPSERT_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) seq, tags FROM topic_changes),
pieces AS (
  SELECT seq, generate_subscripts(string_split(tags, ','), 1) AS pos, unnest(string_split(tags, ',')) AS name
  FROM req WHERE tags IS NOT NULL AND tags <> ''
),
firsts AS (SELECT name, min((seq, pos)) AS f FROM pieces GROUP BY name),
held AS (SELECT name, min(id) AS id FROM tag GROUP BY name)
SELECT f.name, h.id, false AS created FROM firsts f JOIN held h ON h.name = f.name
UNION ALL
SELECT f.name,
       CAST((SELECT coalesce(max(id), 0) FROM tag) + row_number() OVER (ORDER BY f.f) AS INTEGER) AS id,
       true AS created
FROM firsts f WHERE f.name NOT IN (SELECT name FROM tag)
"""

TOPIC_TAG_LINK_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) * FROM topic_changes),
updates AS (SELECT * FROM req WHERE op = 'update' AND id IN (SELECT id FROM topic)),
pieces AS (SELECT id, unnest(string_split(tags, ',')) AS name FROM updates WHERE tags IS NOT NULL AND tags <> ''),
pairs AS (SELECT DISTINCT p.id AS topic_id, t.id AS tag_id FROM pieces p JOIN tag t ON t.name = p.name),
existing AS (SELECT DISTINCT ON (topic_id, tag_id) topic_id, tag_id, is_del FROM topic_tag)
SELECT topic_id, tag_id, is_del FROM existing
UNION ALL
SELECT topic_id, tag_id, false FROM pairs
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.topic_id = pairs.topic_id AND e.tag_id = pairs.tag_id)
"""

TOPIC_TAG_REPLACE_SQL = f"""
WITH upsert AS ({TAG_UPSERT_SQL}),
req AS (SELECT DISTINCT ON (seq) * FROM topic_changes),
latest AS (
  SELECT DISTINCT ON (id) id, tags FROM req
  WHERE op = 'update' AND tags IS NOT NULL AND id IN (SELECT id FROM topic)
  ORDER BY id, seq DESC
),
named AS (
  SELECT DISTINCT l.id AS topic_id, u.id AS tag_id
  FROM (SELECT id, unnest(string_split(tags, ',')) AS name FROM latest WHERE tags <> '') l
  JOIN upsert u ON u.name = l.name
)
SELECT topic_id, tag_id, is_del FROM topic_tag WHERE topic_id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT topic_id, tag_id, false FROM named
"""

SOFT_DELETE_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) * FROM catalog_changes WHERE entity IN ('subject', 'tag') AND op IN ('delete', 'restore')),
known AS (
  SELECT r.*, coalesce((r.entity = 'subject' AND r.target_id IN (SELECT id FROM subject))
           OR (r.entity = 'tag' AND r.target_id IN (SELECT id FROM tag)), false) AS is_known
  FROM req r
),
ranked AS (
  SELECT *, CASE WHEN is_known THEN seq = max(seq) OVER (PARTITION BY entity, target_id) END AS is_last FROM known
),
final AS (SELECT entity, target_id, op = 'delete' AS flag FROM ranked WHERE is_known AND is_last)
SELECT r.seq, r.entity, r.target_id AS id,
       CASE WHEN NOT r.is_known THEN 'not_found' WHEN NOT r.is_last THEN 'superseded' ELSE 'ok' END AS status,
       CASE WHEN r.is_known THEN coalesce(f.flag,
              CASE WHEN r.entity = 'subject' THEN (SELECT s.is_del FROM subject s WHERE s.id = r.target_id)
                   ELSE (SELECT t.is_del FROM tag t WHERE t.id = r.target_id) END) END AS is_del
FROM ranked r LEFT JOIN final f ON f.entity = r.entity AND f.target_id = r.target_id
"""

ADMIN_SOFT_DELETE_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) * FROM catalog_changes WHERE entity = 'admin' AND op IN ('delete', 'restore')),
joined AS (SELECT r.*, a.id AS aid, a.is_sys, a.is_del AS old_flag FROM req r LEFT JOIN admin_account a ON a.id = r.target_id),
ranked AS (
  SELECT *, seq = max(seq) FILTER (WHERE aid IS NOT NULL AND NOT is_sys) OVER (PARTITION BY target_id) AS is_last FROM joined
),
final AS (SELECT target_id, op = 'delete' AS flag FROM ranked WHERE aid IS NOT NULL AND NOT is_sys AND is_last)
SELECT r.seq, r.target_id AS id,
       CASE WHEN r.aid IS NULL THEN 'not_found' WHEN r.is_sys THEN 'skipped'
            WHEN NOT r.is_last THEN 'superseded' ELSE 'ok' END AS status,
       CASE WHEN r.aid IS NOT NULL THEN coalesce(f.flag, r.old_flag) END AS is_del
FROM ranked r LEFT JOIN final f ON f.target_id = r.target_id
"""

TOPIC_SOFT_DELETE_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) * FROM catalog_changes WHERE entity = 'topic' AND op IN ('delete', 'restore')),
known AS (SELECT r.*, coalesce(r.target_id IN (SELECT id FROM topic), false) AS is_known FROM req r),
ranked AS (SELECT *, CASE WHEN is_known THEN seq = max(seq) OVER (PARTITION BY target_id) END AS is_last FROM known),
links AS (SELECT topic_id, count(*) AS n FROM (SELECT DISTINCT topic_id, tag_id FROM topic_tag) GROUP BY topic_id)
SELECT r.seq, r.target_id AS id,
       CASE WHEN NOT r.is_known THEN 'not_found' WHEN NOT r.is_last THEN 'superseded' ELSE 'ok' END AS status,
       CAST(CASE WHEN r.is_known AND r.is_last THEN 1 ELSE 0 END AS BIGINT) AS topic_rows,
       CAST(CASE WHEN r.is_known AND r.is_last THEN coalesce(l.n, 0) ELSE 0 END AS BIGINT) AS link_rows
FROM ranked r LEFT JOIN links l ON l.topic_id = r.target_id
"""

# Validity shared by article creates and updates.
ARTICLE_VALID = """(
  subject_id IS NOT NULL AND title IS NOT NULL AND slug IS NOT NULL AND summary IS NOT NULL AND src IS NOT NULL
  AND author IS NOT NULL AND md IS NOT NULL AND tags IS NOT NULL
  AND sid IS NOT NULL AND sid IN (SELECT id FROM subject)
  AND length(rtrim(title)) <= 255 AND length(rtrim(slug)) <= 100 AND length(rtrim(summary)) <= 255
  AND length(rtrim(author)) <= 50 AND length(rtrim(src)) <= 50
  AND NOT list_bool_or(list_transform(string_split(tags, ','), lambda p: length(rtrim(p)) > 100))
)"""

PUBLISH_TOPICS_SQL = f"""
WITH {TOPIC_REQUESTS_CTE},
creates AS (
  SELECT seq, sid, slug, {ARTICLE_VALID} AS valid,
         EXISTS (SELECT 1 FROM topic t WHERE t.subject_id = sid AND t.slug = req.slug) AS held
  FROM req WHERE op = 'create'
),
firsts AS (SELECT sid, slug, min(seq) AS first_seq FROM creates WHERE valid AND NOT held GROUP BY sid, slug),
decided AS (
  SELECT c.seq,
    CASE WHEN c.held THEN 'exists' WHEN NOT c.valid THEN 'invalid'
         WHEN c.seq = f.first_seq THEN 'ok' ELSE 'exists' END AS status
  FROM creates c LEFT JOIN firsts f ON f.sid = c.sid AND f.slug = c.slug
)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN (SELECT coalesce(max(id), 0) FROM topic)
            + row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS id
FROM decided
"""

REVISE_TOPICS_SQL = f"""
WITH {TOPIC_REQUESTS_CTE},
updates AS (
  SELECT seq, id, sid, slug, coalesce(id IN (SELECT id FROM topic), false) AS known, {ARTICLE_VALID} AS valid
  FROM req WHERE op = 'update'
),
kept AS (
  SELECT *, known AND valid AND seq = max(seq) FILTER (WHERE known AND valid) OVER (PARTITION BY id) AS is_kept
  FROM updates
),
claims AS (
  SELECT *,
    EXISTS (SELECT 1 FROM topic t WHERE t.subject_id = kept.sid AND t.slug = kept.slug AND t.id <> kept.id) AS other,
    seq = min(seq) FILTER (WHERE is_kept) OVER (PARTITION BY sid, slug) AS first_claim
  FROM kept
)
SELECT seq, id,
  CASE WHEN NOT known THEN 'not_found' WHEN NOT valid THEN 'invalid' WHEN NOT is_kept THEN 'superseded'
       WHEN other OR NOT first_claim THEN 'exists' ELSE 'ok' END AS status
FROM claims
"""


def _create_sql(entity: str, table: str, key: str, valid: str) -> str:
    """Creates of one entity: taken keys, then invalid rows, then the lowest seq per key."""
    return f"""
WITH req AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM catalog_changes) WHERE entity = '{entity}' AND op = 'create'),
judged AS (
  SELECT seq, {key} AS k, {valid} AS valid,
         EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = req.{key}) AS held
  FROM req
),
firsts AS (SELECT k, min(seq) AS first_seq FROM judged WHERE valid AND NOT held GROUP BY k),
decided AS (
  SELECT j.seq, CASE WHEN j.held THEN 'exists' WHEN NOT j.valid THEN 'invalid'
                     WHEN j.seq = f.first_seq THEN 'ok' ELSE 'exists' END AS status
  FROM judged j LEFT JOIN firsts f ON f.k = j.k
)
SELECT seq, status,
       CAST(CASE WHEN status = 'ok' THEN (SELECT coalesce(max(id), 0) FROM {table})
            + row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS INTEGER) AS id
FROM decided
"""


def _update_sql(entity: str, table: str, claim: str | None, valid: str) -> str:
    """Keyed updates of one entity: unknown, invalid, superseded, then claimed values."""
    claim_cols = f", {claim} AS k" if claim else ", NULL AS k"
    other = (
        f"EXISTS (SELECT 1 FROM {table} t WHERE t.{claim} = kept.k AND t.id <> kept.target_id)" if claim else "false"
    )
    first = "seq = min(seq) FILTER (WHERE is_kept) OVER (PARTITION BY k)" if claim else "true"
    return f"""
WITH req AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM catalog_changes) WHERE entity = '{entity}' AND op = 'update'),
judged AS (
  SELECT seq, target_id {claim_cols}, target_id IN (SELECT id FROM {table}) AS known, coalesce({valid}, false) AS valid
  FROM req
),
kept AS (
  SELECT *, known AND valid AND seq = max(seq) FILTER (WHERE known AND valid) OVER (PARTITION BY target_id) AS is_kept
  FROM judged
),
claims AS (SELECT *, {other} AS other, {first} AS first_claim FROM kept)
SELECT seq,
  CASE WHEN target_id IS NULL OR NOT known THEN 'not_found' WHEN NOT valid THEN 'invalid'
       WHEN NOT is_kept THEN 'superseded' WHEN other OR NOT first_claim THEN 'exists' ELSE 'ok' END AS status,
  CAST(target_id AS INTEGER) AS id
FROM claims
"""


_SUBJECT_VALID = (
    "(name IS NOT NULL AND slug IS NOT NULL AND summary IS NOT NULL AND length(rtrim(name)) <= 100"
    " AND length(rtrim(slug)) <= 100 AND length(rtrim(summary)) <= 255)"
)
_TAG_VALID = "(name IS NOT NULL AND length(rtrim(name)) <= 100)"
_ADMIN_CREATE_VALID = (
    "(username IS NOT NULL AND password IS NOT NULL AND length(rtrim(username)) <= 50 AND length(rtrim(password)) <= 255)"
)
_ADMIN_UPDATE_VALID = "(password IS NOT NULL AND length(rtrim(password)) <= 255)"

SUBJECT_CREATE_SQL = _create_sql("subject", "subject", "slug", _SUBJECT_VALID)
TAG_CREATE_SQL = _create_sql("tag", "tag", "name", _TAG_VALID)
ADMIN_CREATE_SQL = _create_sql("admin", "admin_account", "username", _ADMIN_CREATE_VALID)
SUBJECT_UPDATE_SQL = _update_sql("subject", "subject", "slug", _SUBJECT_VALID)
TAG_RENAME_SQL = _update_sql("tag", "tag", "name", _TAG_VALID)
ADMIN_UPDATE_SQL = _update_sql("admin", "admin_account", None, _ADMIN_UPDATE_VALID)
