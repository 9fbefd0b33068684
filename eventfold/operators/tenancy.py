"""Tenant isolation, the tenant change feed, and the source database's constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold import schemas
from eventfold.operators.common import USER_KEY

# Allowed values of tenants.plan_type, compared exactly (case-sensitive).
PLAN_TYPES = ("free", "pro", "enterprise")


def check_tenant_writes(decoded: DataFrame, tenant_id: str) -> DataFrame:
    """Decoded envelopes a tenant may not write: any whose tenant differs, a NULL
    tenant (including malformed envelopes) counting as different.

    Written as a null-safe anti join against a one-row side holding the tenant: a
    plain filter would be pushed below the decoding projection and repeat the JSON
    parse for every output column. Without a tenant nobody may write, which is an error."""
    if not tenant_id:
        raise ValueError("no tenant given to check writes for")
    allowed = F.broadcast(decoded.sparkSession.createDataFrame([(tenant_id,)], "allowed_tenant string"))
    return decoded.join(allowed, decoded["tenant_id"].eqNullSafe(allowed["allowed_tenant"]), "left_anti").select(
        "batch_id", "event_id", "tenant_id"
    )


# --- constraints -------------------------------------------------------------------

def _violations(table: str, rule: str, df: DataFrame, count: F.Column) -> DataFrame:
    return df.agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _duplicate_key_rows(table: str, rule: str, df: DataFrame, key: list[str]) -> DataFrame:
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return _violations(table, rule, dup, F.sum("n"))


def _key_and_null_rows(table: str, df: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    """The primary key and not-null rules of a table, counted in one pass over it."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls")).agg(
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated"), F.sum("nulls").alias("nulls"))
    found = [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                      F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias("violations"))
             for rule, column in (("primary key", "repeated"), ("not null", "nulls"))]
    return counts.select(F.inline(F.array(*found)))


def check_constraints(tenants: DataFrame, users: DataFrame, events: DataFrame,
                      archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows breaking each key, uniqueness, domain, not-null and foreign-key rule of the
    source database: one row per (table_name, rule), 0 when none."""
    event_required = ["event_id", "tenant_id", "user_id", "event_name", "event_time", "properties", "ingested_at"]
    parts = [
        _key_and_null_rows("tenants", tenants, ["tenant_id"], [f.name for f in schemas.TENANTS.fields]),
        _duplicate_key_rows("tenants", "unique slug", tenants, ["slug"]),
        _violations("tenants", "plan domain", tenants,
                    F.count_if(F.col("plan_type").isNull() | ~F.col("plan_type").isin(*PLAN_TYPES))),
        _key_and_null_rows("user_profiles", users, USER_KEY, ["tenant_id", "user_id", "metadata", "created_at"]),
        _violations("user_profiles", "foreign key",
                    users.join(tenants.select("tenant_id").distinct(), "tenant_id", "left_anti"),
                    F.count(F.lit(1))),
        _key_and_null_rows("event_log", events, ["event_id", "event_time"], event_required),
        _key_and_null_rows("event_archive", archive, ["event_id", "event_time"], event_required + ["archived_at"]),
        _key_and_null_rows("dedup_ledger", ledger, ["event_id"], ["event_id", "tenant_id", "received_at"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# --- deletes -----------------------------------------------------------------------

def deleted_tenant_ids(tenants: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct tenant ids named by 'delete' changes that exist in ``tenants``."""
    named = changes.where(F.col("op") == "delete").select("tenant_id").distinct()
    return named.join(tenants.select("tenant_id"), "tenant_id", "left_semi")


def delete_tenants(tenants: DataFrame, users: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the tenants in ``ids`` and cascade to their users. Events, archive and
    ledger rows are not touched. Returns (report, remaining tenants, remaining users);
    the report has one row per deleted tenant with its number of user rows."""
    ids = ids.select("tenant_id").distinct()
    removed = users.join(ids, "tenant_id", "left_semi").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("users_removed")
    )
    report = ids.join(removed, "tenant_id", "left").select(
        "tenant_id", F.coalesce("users_removed", F.lit(0)).cast("bigint").alias("users_removed")
    )
    return (report, tenants.join(ids, "tenant_id", "left_anti"), users.join(ids, "tenant_id", "left_anti"))


# --- change feed -------------------------------------------------------------------

_STATE = ("name", "slug", "plan_type", "is_active", "created_at", "updated_at")


def _timeline(steps: DataFrame, forced: list[int]) -> DataFrame:
    """Each tenant's state after every step of its history, with built-in windows.

    A tenant's history is split into segments at its deletes (a delete opens a new
    segment in which the tenant is absent). In a segment the tenant exists from its
    stored row (first segment only) or from the first upsert that can create it:
    a valid plan, a name and a slug, and not a known slug collision. From then on
    every upsert with a valid plan (and no known collision) applies, and each field
    holds its last non-NULL value. Groups are one tenant's history, so no partition
    is large.
    """
    by_tenant = Window.partitionBy("tenant_id").orderBy("pos")
    is_upsert = F.col("op") == "upsert"
    plan_ok = F.col("plan_type").isNull() | F.col("plan_type").isin(*PLAN_TYPES)
    collided = F.col("change_id").isin(forced) if forced else F.lit(False)
    can_update = is_upsert & plan_ok & ~collided
    can_create = can_update & F.col("name").isNotNull() & F.col("slug").isNotNull()
    staged = steps.withColumn(
        "seg", F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).over(
            by_tenant.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segment = Window.partitionBy("tenant_id", "seg")
    initial = F.col("change_id").isNull()  # the stored row, which comes before all changes
    staged = staged.withColumn("created_pos", F.min(F.when(initial | can_create, F.col("pos"))).over(segment))
    present = F.col("created_pos").isNotNull() & (F.col("pos") >= F.col("created_pos"))
    accepted = initial | (F.col("op") == "delete") | (present & can_update)
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(~is_upsert, F.lit("unknown operation"))
        .when(~plan_ok, F.lit("plan domain"))
        .when(collided, F.lit("slug collision"))
        .otherwise(F.lit("insert without name or slug"))
    )
    creating = is_upsert & (F.col("pos") == F.col("created_pos"))
    applied = accepted & present & ~initial
    value = {
        "name": F.when(initial | applied, F.col("name")),
        "slug": F.when(initial | applied, F.col("slug")),
        "plan_type": F.when(initial, F.col("plan_type")).when(
            applied, F.when(creating, F.coalesce("plan_type", F.lit("free"))).otherwise(F.col("plan_type"))),
        "is_active": F.when(initial, F.col("is_active")).when(
            applied, F.when(creating, F.coalesce("is_active", F.lit(True))).otherwise(F.col("is_active"))),
        "created_at": F.when(initial, F.col("created_at")).when(applied & creating, F.col("changed_at")),
        "updated_at": F.when(initial, F.col("updated_at")).when(applied, F.col("changed_at")),
    }
    running = Window.partitionBy("tenant_id", "seg").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    flagged = staged.select(
        "tenant_id", "change_id", "pos", accepted.alias("accepted"), reason.alias("reason"),
        present.alias("present"), *[value[c].alias(f"_{c}") for c in _STATE], "seg")
    return flagged.select(
        "tenant_id", "change_id", "pos", "accepted", "reason", "present",
        *[F.when(F.col("present"), F.last(f"_{c}", ignorenulls=True).over(running)).alias(c) for c in _STATE],
    )


def _new_tenant_id(change_id: F.Column) -> F.Column:
    """Deterministic id for a tenant created by a change without one, so that a retried
    run assigns the same id."""
    h = F.md5(F.concat(F.lit("tenant-change:"), change_id.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def upsert_tenants(tenants: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the change feed in (changed_at, change_id) order (see :func:`_settled`).

    Returns (tenants after the feed, rejected changes with their reason, ids of
    tenants the feed deleted at some point, even if re-created later).
    """
    timeline = _settled(tenants, changes)
    final = (
        timeline.where(F.col("accepted"))
        .withColumn("_last", F.max("pos").over(Window.partitionBy("tenant_id")))
        .where((F.col("pos") == F.col("_last")) & F.col("present"))
        .select(*[f.name for f in schemas.TENANTS.fields])
    )
    rejected = timeline.where(~F.col("accepted")).select("change_id", "tenant_id", "reason")
    was_present = F.lag("present").over(Window.partitionBy("tenant_id").orderBy("pos"))
    deleted = (timeline.where(F.col("accepted")).withColumn("_was", was_present)
               .where(F.col("_was") & ~F.col("present")).select("tenant_id").distinct())
    return final, rejected, deleted


def plan_history(tenants: DataFrame, changes: DataFrame) -> DataFrame:
    """Which plan each tenant had when: tenant_id, plan_type, valid_from and valid_to.

    A row holds from ``valid_from`` (NULL: from the start) until before ``valid_to`` (NULL: to
    this day). Changes apply as in :func:`upsert_tenants`; of several at one time the last
    counts. plan_type is NULL while a tenant is deleted."""
    by_time = Window.partitionBy("tenant_id").orderBy(F.col("valid_from").asc_nulls_first())
    states = (
        _settled(tenants, changes).where("accepted")
        .groupBy("tenant_id", F.col("pos.changed_at").alias("valid_from"))
        .agg(F.max_by(F.when(F.col("present"), F.col("plan_type")), "pos").alias("plan_type"))
        # Structs, so that a tenant's first row differs from no row even if it has no plan.
        .withColumn("_same", F.lag(F.struct("plan_type")).over(by_time).eqNullSafe(F.struct("plan_type"))))
    return states.where("NOT _same").select(
        "tenant_id", "plan_type", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def plan_usage(events: DataFrame, history: DataFrame) -> DataFrame:
    """Events of each tenant by the plan in force when they arrived (``ingested_at``). Events are
    counted by arrival time first: one delivery brings many, so the join sees few rows."""
    arrivals = events.groupBy("tenant_id", "ingested_at").agg(F.count("*").alias("_n"))
    in_force = (
        (F.col("h.tenant_id") == F.col("a.tenant_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("ingested_at")))
        & (F.col("valid_to").isNull() | (F.col("ingested_at") < F.col("valid_to"))))
    return arrivals.alias("a").join(history.alias("h"), in_force, "left").groupBy("a.tenant_id", "plan_type").agg(
        F.sum("_n").alias("events"))


def _settled(tenants: DataFrame, changes: DataFrame) -> DataFrame:
    """The state of every tenant after each of its changes, and whether the change was accepted.

    Each tenant's changes are folded in order with window functions over its own
    history (:func:`_timeline`). The only rule that couples tenants is slug
    uniqueness. It is resolved by rounds: fold all tenants, find accepted changes whose
    slug another tenant holds at that moment (an equi-join on slug), reject the earliest one
    of each group of related tenants, and fold again. Tenants are related if they ever hold or
    claim the same slug, directly or through others; no change of one group matters to
    another. Everything before a group's earliest collision is final, so each round
    fixes one collision of every group; a feed without collisions takes one round.
    """
    ordered = changes.withColumn(
        "tenant_id", F.coalesce(F.col("tenant_id"), _new_tenant_id(F.col("change_id")))
    ).withColumn(
        "pos", F.struct("changed_at", "change_id")
    )
    initial = tenants.select(
        "tenant_id", F.lit(None).cast("long").alias("change_id"),
        # NULL sorts first.
        F.struct(F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id")).alias("pos"),
        F.lit(None).cast("string").alias("op"), "name", "slug", "plan_type", "is_active",
        F.lit(None).cast("timestamp").alias("changed_at"), "created_at", "updated_at",
    )
    feed = ordered.select(
        "tenant_id", "change_id", "pos", "op", "name", "slug", "plan_type", "is_active", "changed_at",
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
    )
    steps = initial.unionByName(feed).cache()
    forced: list[int] = []
    related = None
    timeline = _timeline(steps, forced).cache()
    while not (collisions := _collisions(timeline)).isEmpty():
        related = _related_tenants(steps) if related is None else related
        first = collisions.join(related, "tenant_id").groupBy("related").agg(F.min("pos").alias("pos"))
        forced += [r["change_id"] for r in first.select("pos.change_id").collect()]  # each change once, so this ends
        timeline.unpersist()
        timeline = _timeline(steps, forced).cache()
    # The last timeline is cached and fully computed by the collision check, so the
    # input it was built from is no longer needed in memory.
    steps.unpersist()
    return timeline


def _collisions(timeline: DataFrame) -> DataFrame:
    """``tenant_id`` and ``pos`` of the accepted upserts whose resulting slug another tenant holds
    at that moment."""
    acc = timeline.where(F.col("accepted"))
    w = Window.partitionBy("tenant_id").orderBy("pos")
    # Slug held by a tenant from this step until its next accepted step.
    holdings = acc.select(
        F.col("tenant_id").alias("holder"), "slug", "present", F.col("pos").alias("start"), F.lead("pos").over(w).alias("end"),
    ).where(F.col("present") & F.col("slug").isNotNull())
    claims = acc.where(F.col("change_id").isNotNull() & F.col("present")).select("tenant_id", F.col("slug").alias("claimed"), "pos")
    return claims.join(
        holdings,
        (F.col("claimed") == F.col("slug")) & (F.col("tenant_id") != F.col("holder"))
        & (F.col("start") < F.col("pos")) & (F.col("end").isNull() | (F.col("end") > F.col("pos"))),
    ).select("tenant_id", "pos")


def _related_tenants(steps: DataFrame) -> DataFrame:
    """``tenant_id`` and ``related``, the same for all tenants that ever hold or claim the same
    slugs, directly or through others. Each step passes the smallest id on by one slug."""
    slugs = steps.where(F.col("slug").isNotNull()).select("tenant_id", "slug").distinct().cache()
    groups = slugs.select("tenant_id", F.col("tenant_id").alias("related")).distinct()
    while True:
        by_slug = slugs.join(groups, "tenant_id").groupBy("slug").agg(F.min("related").alias("related"))
        wider = slugs.join(by_slug, "slug").groupBy("tenant_id").agg(F.min("related").alias("related")).cache()
        if wider.exceptAll(groups).isEmpty():
            slugs.unpersist()
            return wider
        groups = wider


def _constraint_sql() -> str:
    def dup(table, rule, key):
        return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations"
                f" FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {key} HAVING COUNT(*) > 1)")

    def nulls(table, cols):
        cond = " OR ".join(f"{c} IS NULL" for c in cols)
        return f"SELECT '{table}', 'not null', CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) FROM {table}"

    ev = ["event_id", "tenant_id", "user_id", "event_name", "event_time", "properties", "ingested_at"]
    parts = [
        dup("tenants", "primary key", "tenant_id"),
        dup("tenants", "unique slug", "slug"),
        "SELECT 'tenants', 'plan domain', CAST(COUNT(*) FILTER (WHERE plan_type IS NULL OR plan_type NOT IN"
        " ('free', 'pro', 'enterprise')) AS BIGINT) FROM tenants",
        nulls("tenants", [f.name for f in schemas.TENANTS.fields]),
        dup("user_profiles", "primary key", "tenant_id, user_id"),
        nulls("user_profiles", ["tenant_id", "user_id", "metadata", "created_at"]),
        "SELECT 'user_profiles', 'foreign key', CAST(COUNT(*) AS BIGINT) FROM user_profiles u"
        " WHERE u.tenant_id IS NULL OR u.tenant_id NOT IN (SELECT tenant_id FROM tenants WHERE tenant_id IS NOT NULL)",
        dup("event_log", "primary key", "event_id, event_time"),
        nulls("event_log", ev),
        dup("event_archive", "primary key", "event_id, event_time"),
        nulls("event_archive", ev + ["archived_at"]),
        dup("dedup_ledger", "primary key", "event_id"),
        nulls("dedup_ledger", ["event_id", "tenant_id", "received_at"]),
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _constraint_sql()
