"""Shared rules for applying a batch of change requests to a catalog table.

A batch is a DataFrame of requests with a unique ``seq`` (resent copies are dropped first).
Statuses are decided set-wise, in one plan, whatever the batch size:

* creates: ``exists`` if the table already holds the key (deleted rows too), else ``invalid``,
  else ``ok`` for the lowest ``seq`` per key and ``exists`` for the rest;
* keyed updates: ``not_found`` for a null or unknown target, ``invalid``, ``superseded`` unless
  it is the highest ``seq`` for its target, then ``exists`` when another row held the claimed
  value before the batch or an earlier kept request claims it, else ``ok``.

Several batches can be decided at once, each against its own state of the table: ``by`` names the
columns, of requests and table alike, that tell them apart and put them in order.

"Lowest seq per key" and "highest seq per target" are grouped minima/maxima (partial
aggregation), so a key requested very often is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.functions.ranking import dense_ids

SEQ_BUCKET = 1 << 16


def distinct_requests(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: resent copies are identical, so any copy stands for the request."""
    return changes.dropDuplicates(["seq"])


def first_in_group(df: DataFrame, keys: list[str], eligible: Column, pick=F.min, out: str = "_first") -> DataFrame:
    """Flag rows whose ``seq`` is the ``pick`` (min or max) among eligible rows sharing ``keys``."""
    picked = df.where(eligible).groupBy(*keys).agg(pick("seq").alias("_picked"))
    return df.join(picked, keys, "left").withColumn(
        out, F.coalesce(eligible & (F.col("seq") == F.col("_picked")), F.lit(False))
    ).drop("_picked")


def key_held(df: DataFrame, table: DataFrame, pairs: list[tuple[str, str]], out: str = "_held") -> DataFrame:
    """Flag rows whose key (request columns) is held by some row of ``table`` (table columns)."""
    held = table.select(*[F.col(t).alias(r) for r, t in pairs]).distinct().withColumn(out, F.lit(True))
    keys = [r for r, _ in pairs]
    return df.join(held, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def held_by_other(df: DataFrame, table: DataFrame, pairs: list[tuple[str, str]], target: str, out: str = "_other") -> DataFrame:
    """Flag rows whose key is held by a table row whose id differs from the request's ``target``.

    Holders are first reduced to (how many rows, smallest id) per key, so the join adds at most
    one row per request.
    """
    keys = [r for r, _ in pairs]
    holders = table.groupBy(*[F.col(t).alias(r) for r, t in pairs]).agg(
        F.count(F.lit(1)).alias("_hn"), F.min(F.col("id").cast("long")).alias("_hid")
    )
    joined = df.join(holders, keys, "left")
    other = (F.col("_hn") > 1) | ((F.col("_hn") == 1) & ~F.col("_hid").eqNullSafe(F.col(target).cast("long")))
    return joined.withColumn(out, F.coalesce(other, F.lit(False))).drop("_hn", "_hid")


def next_ids(df: DataFrame, table: DataFrame, id_type: str, order: list[Column] | None = None, out: str = "new_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Dense ids above the table's largest id, increasing in ``order`` (default ``seq``), batch after batch."""
    base = F.coalesce(table.agg(F.max(F.col("id").cast("long"))).scalar(), F.lit(0))
    order = [*map(F.col, by), *(order or [F.col("seq")])]
    with_ids = dense_ids(df, order, F.struct(*by, F.floor(F.col("seq") / SEQ_BUCKET).alias("_seqs")), base, out_col=out)
    return with_ids.withColumn(out, F.col(out).cast(id_type))


def create_statuses(
    requests: DataFrame,
    table: DataFrame,
    pairs: list[tuple[str, str]],
    valid: Column,
    id_type: str,
    by: tuple[str, ...] = (),
    numbered: DataFrame | None = None,
) -> DataFrame:
    """Add ``status`` and ``new_id`` (for ``ok`` rows) to a batch of create requests.

    New ids lie above those in ``numbered`` (default ``table``).
    """
    pairs = [*pairs, *zip(by, by)]
    keys = [r for r, _ in pairs]
    flagged = key_held(requests.withColumn("_valid", F.coalesce(valid, F.lit(False))), table, pairs)
    flagged = first_in_group(flagged, keys, ~F.col("_held") & F.col("_valid"))
    status = (
        F.when(F.col("_held"), F.lit("exists"))
        .when(~F.col("_valid"), F.lit("invalid"))
        .when(F.col("_first"), F.lit("ok"))
        .otherwise(F.lit("exists"))
    )
    decided = flagged.withColumn("status", status).drop("_held", "_first")
    ok = next_ids(decided.where(F.col("status") == "ok"), table if numbered is None else numbered, id_type, by=by).select("seq", "new_id")
    return decided.join(ok, "seq", "left")


def known_targets(
    requests: DataFrame, table: DataFrame, target: str = "target_id", out: str = "_known", by: tuple[str, ...] = ()
) -> DataFrame:
    """Flag requests whose target id exists in ``table`` (deleted rows are known)."""
    ids = table.select(F.col("id").cast("long").alias(target), *by).distinct().withColumn(out, F.lit(True))
    return requests.join(ids, [target, *by], "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def update_statuses(
    requests: DataFrame,
    table: DataFrame,
    valid: Column,
    claims: list[tuple[str, str]] | None = None,
    target: str = "target_id",
    extra_not_found: Column | None = None,
    claim_table: DataFrame | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``status`` to a batch of keyed updates (see the module rules).

    Claimed values are checked against ``claim_table`` (default ``table``), which lets a
    caller also count values claimed by rows created earlier in the same run.
    """
    flagged = known_targets(requests, table, target, by=by).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    not_found = ~F.col("_known") if extra_not_found is None else (~F.col("_known") | extra_not_found)
    flagged = flagged.withColumn("_nf", not_found)
    flagged = first_in_group(flagged, [target, *by], ~F.col("_nf") & F.col("_valid"), pick=F.max, out="_kept")
    if claims:
        claims = [*claims, *zip(by, by)]
        keys = [r for r, _ in claims]
        flagged = held_by_other(flagged, table if claim_table is None else claim_table, claims, target)
        flagged = first_in_group(flagged, keys, F.col("_kept"), out="_first_claim")
        clash = F.col("_other") | ~F.col("_first_claim")
    else:
        clash = F.lit(False)
    status = (
        F.when(F.col("_nf"), F.lit("not_found"))
        .when(~F.col("_valid"), F.lit("invalid"))
        .when(~F.col("_kept"), F.lit("superseded"))
        .when(clash, F.lit("exists"))
        .otherwise(F.lit("ok"))
    )
    return flagged.withColumn("status", status)


def flag_statuses(requests: DataFrame, table: DataFrame, target: str = "target_id", skip: Column | None = None) -> DataFrame:
    """Statuses for delete/restore requests: ``not_found``, optional ``skipped``, ``superseded``, ``ok``."""
    flagged = known_targets(requests, table, target)
    if skip is not None:
        sys_ids = table.where(skip).select(F.col("id").cast("long").alias(target)).distinct().withColumn("_skip", F.lit(True))
        flagged = flagged.join(sys_ids, target, "left").withColumn("_skip", F.coalesce(F.col("_skip"), F.lit(False)))
    else:
        flagged = flagged.withColumn("_skip", F.lit(False))
    flagged = first_in_group(flagged, [target], F.col("_known") & ~F.col("_skip"), pick=F.max, out="_kept")
    status = (
        F.when(~F.col("_known"), F.lit("not_found"))
        .when(F.col("_skip"), F.lit("skipped"))
        .when(~F.col("_kept"), F.lit("superseded"))
        .otherwise(F.lit("ok"))
    )
    return flagged.withColumn("status", status)


def apply_updates(table: DataFrame, updates: DataFrame, columns: list[str], key: str = "id", by: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``columns`` of the rows named in ``updates`` (one row per key); others unchanged."""
    renamed = updates.select(key, *by, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = table.join(renamed, [key, *by], "left")
    out = [
        F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in columns else F.col(c)
        for c in table.columns
    ]
    return joined.select(*out)
