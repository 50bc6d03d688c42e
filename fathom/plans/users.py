"""Reporting user dimension: stage and cleanse users, flag, categorise, track activity, merge changes.

Inputs are the source system's current users, their change feed, typed identifier links, the
requests they create, and the run log of the nightly refresh.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.strings import default_blank, digits_only, mask_postal
from fathom.functions.time import utc_date
from fathom.operators import changes, quality, stats, windows
from fathom.operators.stats import attach_scalars, exact_quantiles
from fathom.session import cut_lineage, run_folder
from fathom.sinks.files import read_csv_strings, write_single_csv
from fathom.sources.tables import read_table

#: Columns a change to a user can touch.
TRACKED = ("display_name", "organization_name", "user_type", "state", "zip", "email", "office_phone", "deleted")
#: Tracked text columns where NULL and blank count as the same value.
TRACKED_TEXT = ("display_name", "organization_name", "state", "zip", "email", "office_phone")

#: Revenue sources in priority order, with the column each one gets.
REVENUE_SOURCES = (
    ("EHR", "ehr"),
    ("LTC Integration", "ltc_integration"),
    ("EasyButtonMsg", "easybuttonmsg"),
    ("EasyButton", "easybutton"),
    ("Pharmacy", "pharmacy"),
    ("Physician", "physician"),
)

#: User-agent keywords (case-sensitive substrings) and the client family each one marks.
AGENT_KEYWORDS = (("Chrome", "browser"), ("Python", "sdk"), ("Java", "sdk"), ("cli/", "cli"), ("console", "console"))

#: Identifier prefix that marks test provider numbers.
TEST_NPI_PREFIX = "78787878"


# --------------------------------------------------------------------------- DataFrame operators


def cleanse(users: DataFrame) -> DataFrame:
    """Staging form of users: placeholders for missing text, digit-only codes, readable user type."""
    type_text = F.replace(F.col("user_type").cast("string"), F.lit("8"), F.lit("Retail Pharmacy"))
    return users.select(
        "user_id",
        "username",
        "display_name",
        default_blank("organization_name").alias("organization_name"),
        F.coalesce(type_text, F.lit("Unknown")).alias("user_type_name"),
        default_blank("street").alias("street"),
        default_blank("city").alias("city"),
        default_blank("state").alias("state"),
        digits_only("zip").alias("zip"),
        default_blank("email").alias("email"),
        digits_only("office_phone").alias("phone"),
        digits_only("office_fax").alias("fax"),
        default_blank("referral_source").alias("referral_source"),
        F.trim("referral_type").alias("referral_type"),
        F.trim("software_vendor").alias("software_vendor"),
        "deleted",
        "created_on",
        F.when(F.col("deleted"), F.col("deleted_on")).alias("deleted_on"),
    )


def safe_zips(staged: DataFrame) -> DataFrame:
    """Cleansed zip and its coarsened form for sparsely populated areas."""
    return staged.select("user_id", "zip", mask_postal("zip").alias("safe_zip"))


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (rows sharing an id are copies)."""
    return requests.dropDuplicates(["request_id"])


def is_relay(api_client: str = "api_client") -> F.Column:
    return F.coalesce(F.lower(F.col(api_client)).startswith("relayh"), F.lit(False))


def request_totals(requests: DataFrame) -> DataFrame:
    """Per creator: requests, real requests and real requests through relay clients."""
    real = F.coalesce(F.col("is_real"), F.lit(False))
    return (
        unique_requests(requests)
        .filter(F.col("creator_user_id").isNotNull())
        .groupBy("creator_user_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(real).alias("real_requests"),
            F.count_if(real & is_relay()).alias("relay_requests"),
        )
    )


def daily_rates(requests: DataFrame, as_of: date) -> DataFrame:
    """Real and relay requests per calendar day since each creator's first request (4 decimals)."""
    real = F.coalesce(F.col("is_real"), F.lit(False))
    per = (
        unique_requests(requests)
        .filter(F.col("creator_user_id").isNotNull())
        .groupBy("creator_user_id")
        .agg(
            F.min("created_at").alias("first_touch"),
            F.count_if(real).alias("real_requests"),
            F.count_if(real & is_relay()).alias("relay_requests"),
        )
    )
    days = F.datediff(F.lit(as_of), utc_date("first_touch")).cast("int")

    def rate(count: str) -> F.Column:
        exact = F.col(count).cast("decimal(20,0)") / F.col("days").cast("decimal(10,0)")
        value = F.when(F.col("days") == 0, F.col(count).cast("decimal(38,10)")).otherwise(exact)
        return F.round(value, 4).cast("decimal(18,4)")

    return per.withColumn("days", days).select(
        "creator_user_id", "first_touch", "days", rate("real_requests").alias("real_per_day"),
        rate("relay_requests").alias("relay_per_day"),
    )


def revenue_flags(requests: DataFrame) -> DataFrame:
    """Per creator with a listed source: a 0/1 column per source and the first present by priority."""
    norm = F.lower(F.rtrim(F.col("revenue_source")))
    listed = requests.filter(F.col("creator_user_id").isNotNull() & norm.isin([s.lower() for s, _ in REVENUE_SOURCES]))
    flags = listed.groupBy("creator_user_id").agg(
        *[F.max(F.when(norm == F.lit(s.lower()), F.lit(1)).otherwise(F.lit(0))).alias(c) for s, c in REVENUE_SOURCES]
    )
    pick = None
    for s, c in REVENUE_SOURCES:
        pick = (F.when if pick is None else pick.when)(F.col(c) == 1, F.lit(s))
    return flags.withColumn("user_category", pick)


def npi_links(identifiers: DataFrame) -> DataFrame:
    return identifiers.filter(F.upper(F.col("identifier_type")) == "NPI")


def is_ten_digits(c: str = "identifier") -> F.Column:
    return F.coalesce(F.col(c).rlike(r"^[0-9]{10}\z"), F.lit(False))


def user_npis(users: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Smallest well-formed NPI per user, the number of NPI links, and whether it is a test number."""
    per = npi_links(identifiers).groupBy("user_id").agg(
        F.min(F.when(is_ten_digits(), F.col("identifier"))).alias("npi"), F.count(F.lit(1)).alias("npi_links")
    )
    out = users.select("user_id").join(per, "user_id", "left")
    return out.select(
        "user_id",
        "npi",
        F.coalesce(F.col("npi_links"), F.lit(0)).cast("bigint").alias("npi_links"),
        F.coalesce(F.col("npi").startswith(TEST_NPI_PREFIX), F.lit(False)).alias("test_npi"),
    )


#: Patterns (lower case) that mark internal or test accounts.
INTERNAL_EMAIL_DOMAIN = "@corp.example.com"
INTERNAL_EMAIL_MARK = "_testing"
INTERNAL_NAME_MARK = "functional test"
INTERNAL_USERNAME_MARK = "rx_test_drugstore"


def internal_flags(users: DataFrame, identifiers: DataFrame) -> DataFrame:
    """0/1 internal flag and the number of rules hit, from e-mail, name and test identifiers."""
    test_links = (
        npi_links(identifiers)
        .filter(is_ten_digits() & F.col("identifier").startswith(TEST_NPI_PREFIX))
        .select("user_id")
        .distinct()
        .withColumn("__test_npi", F.lit(True))
    )
    j = users.join(test_links, "user_id", "left")
    rules = [
        F.lower("email").endswith(INTERNAL_EMAIL_DOMAIN),
        F.lower("email").contains(INTERNAL_EMAIL_MARK),
        F.lower("display_name").contains(INTERNAL_NAME_MARK),
        F.lower("username").contains(INTERNAL_USERNAME_MARK),
        F.col("__test_npi"),
    ]
    hits = sum((F.coalesce(r, F.lit(False)).cast("int") for r in rules), F.lit(0))
    return j.select("user_id", (hits > 0).cast("int").alias("is_internal"), hits.cast("int").alias("rules_hit"))


def identifier_category(identifiers: DataFrame) -> DataFrame:
    """Category from identifier types: NPI or NCPDP, then NN..., then epoc..., per user."""
    t = F.upper(F.col("identifier_type"))
    per = identifiers.groupBy("user_id").agg(
        F.max(t.isin("NPI", "NCPDP").cast("int")).alias("__pa"),
        F.max(t.startswith("NN").cast("int")).alias("__nn"),
        F.max(t.startswith("EPOC").cast("int")).alias("__ep"),
    )
    cat = (
        F.when(F.col("__pa") == 1, F.lit("PriorAuthPlus"))
        .when(F.col("__nn") == 1, F.lit("Navinet"))
        .when(F.col("__ep") == 1, F.lit("ePocrates"))
    )
    return per.select("user_id", cat.alias("id_category")).filter(F.col("id_category").isNotNull())


def type_category(user_type_name: str = "user_type_name") -> F.Column:
    c = F.col(user_type_name)
    return F.when(c.contains("Pharmacy") | (c == "8"), F.lit("Pharmacy")).otherwise(F.lit("Physician"))


def categories_before_default(users: DataFrame, identifiers: DataFrame, requests: DataFrame) -> DataFrame:
    """Category from identifier rules (rule 1), else revenue sources (rule 2); NULL otherwise."""
    by_id = identifier_category(identifiers)
    by_rev = revenue_flags(requests).select(F.col("creator_user_id").alias("user_id"), F.col("user_category").alias("rev"))
    j = cleanse(users).select("user_id", "user_type_name").join(by_id, "user_id", "left").join(by_rev, "user_id", "left")
    return j.select(
        "user_id",
        "user_type_name",
        F.coalesce("id_category", "rev").alias("category"),
        F.when(F.col("id_category").isNotNull(), F.lit(1)).when(F.col("rev").isNotNull(), F.lit(2)).alias("rule"),
    )


def categorise(users: DataFrame, identifiers: DataFrame, requests: DataFrame) -> DataFrame:
    """One category per user by the first applying rule; ``rule`` says which."""
    pre = categories_before_default(users, identifiers, requests)
    return pre.select(
        "user_id",
        F.coalesce("category", type_category()).alias("category"),
        F.coalesce("rule", F.lit(3)).cast("int").alias("rule"),
    )


def zip_state_lookup(staged: DataFrame) -> DataFrame:
    """Most frequent valid state per three-digit zip prefix (ties to the smallest state)."""
    valid = staged.filter(F.col("state").rlike(r"^[A-Z]{2}\z") & F.col("zip").rlike(r"^[0-9]+\z"))
    counts = valid.groupBy(F.substring("zip", 1, 3).alias("prefix"), "state").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("prefix").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("state"))).alias("b"))
    return best.select("prefix", F.col("b.state").alias("lookup_state"))


def fill_states(staged: DataFrame) -> DataFrame:
    """State from the zip-prefix lookup where the prefix is known, else the cleansed state."""
    # At most one row per three-character prefix, so the lookup is small by construction.
    lookup = F.broadcast(zip_state_lookup(staged))
    j = staged.select("user_id", "zip", F.col("state").alias("old")).join(
        lookup, F.substring(F.col("zip"), 1, 3) == lookup["prefix"], "left"
    )
    state = F.coalesce(F.col("lookup_state"), F.col("old"))
    return j.select("user_id", "zip", state.alias("state"), (~state.eqNullSafe(F.col("old"))).alias("changed"))


def merge_feed(users: DataFrame, updates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Apply the latest upsert or delete per user with ordered clauses: delete, update, insert."""
    feed = updates.dropDuplicates(["update_id"])
    if as_of is not None:
        feed = feed.filter(F.col("changed_at") <= F.lit(as_of))
    latest = changes.latest_change(feed, "user_id", "changed_at", "update_id", op_col="op", ops=("upsert", "delete"))
    return changes.merge(
        users.select("user_id", *TRACKED),
        latest.select("user_id", "op", *TRACKED),
        ["user_id"],
        matched=[(F.col("s__op") == "delete", "delete"), (None, "update")],
        not_matched=[(F.col("s__op") == "upsert", "insert")],
        columns=list(TRACKED),
    )


def versions_of(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every user with the time it was valid, from ``valid_from`` until just before ``valid_to``.

    The users as given hold from the beginning (NULL); a version without an end (NULL) still holds.  A deletion ends a
    version without starting one, and a change that alters nothing does neither.
    """
    feed = updates.withColumn("op", F.lower(F.trim("op"))).where(F.col("op").isin("upsert", "delete"))
    newest = feed.groupBy("user_id", F.col("changed_at").alias("valid_from")).agg(F.max_by(F.struct("op", *TRACKED), "update_id").alias("c"))
    state = F.when(F.col("c.op") == "upsert", F.struct(*[F.col(f"c.{c}").alias(c) for c in TRACKED]))
    states = users.select("user_id", F.lit(None).cast("timestamp").alias("valid_from"), F.struct(*TRACKED).alias("state")).unionByName(newest.select("user_id", "valid_from", state.alias("state")))
    by_time = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("valid_from"))
    changed = states.where("state IS NOT NULL OR valid_from IS NOT NULL").withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_time)).where("state IS NOT NULL").select("user_id", "state.*", "valid_from", "valid_to")


def apply_changes(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest upsert per user, updating only real differences, never deleting."""
    feed = updates.dropDuplicates(["update_id"])
    latest = changes.latest_change(feed, "user_id", "changed_at", "update_id", op_col="op", ops=("upsert",))
    return changes.upsert_changed(
        users.select("user_id", *TRACKED), latest.select("user_id", *TRACKED), ["user_id"], TRACKED, TRACKED_TEXT
    )


def surrogate_keys(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Dense keys: existing users by id first, then new users by first change time and id."""
    existing = users.select("user_id").distinct()
    n = existing.count()
    old = changes.assign_identity(existing, ["user_id"], "user_key", start=1).withColumn("is_new", F.lit(False))
    fresh = (
        updates.join(existing, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.min("changed_at").alias("first_change"))
    )
    new = changes.assign_identity(fresh, ["first_change", "user_id"], "user_key", start=n + 1).withColumn(
        "is_new", F.lit(True)
    )
    return old.select("user_id", "user_key", "is_new").unionByName(new.select("user_id", "user_key", "is_new"))


def user_rules() -> dict[str, F.Column]:
    """Table rules on users: NOT NULL columns and CHECK predicates."""
    return {
        "nn_username": F.col("username").isNotNull(),
        "nn_display_name": F.col("display_name").isNotNull(),
        "nn_email": F.col("email").isNotNull(),
        "ck_deleted_after_created": F.col("deleted_on").isNull() | (F.col("deleted_on") >= F.col("created_on")),
        "ck_deleted_dated": (~F.col("deleted")) | F.col("deleted_on").isNotNull(),
    }


def resume_mark_of(runs: DataFrame) -> DataFrame:
    """The UTC date of the last finished run and the request mark of the first run the day before."""
    last = runs.filter(F.col("end_time").isNotNull()).agg(F.max_by("start_time", "run_id").alias("__s"))
    last = last.select(utc_date("__s").alias("as_of_date"))
    prev = attach_scalars(runs, last).filter(utc_date("start_time") == F.date_sub("as_of_date", 1))
    mark = prev.agg(F.min_by("max_request_id", "run_id").alias("mark"))
    return attach_scalars(last, mark)


def refresh_activity(users: DataFrame, requests: DataFrame, runs: DataFrame) -> DataFrame:
    """First and last request time per user from requests at or above the resume mark."""
    mark = resume_mark_of(runs).select("mark")
    facts = attach_scalars(requests.select("request_id", "creator_user_id", "created_at"), mark).filter(
        F.col("mark").isNull() | (F.col("request_id") >= F.col("mark"))
    )
    dim = users.select("user_id")
    return changes.refresh_first_last(dim, facts, "user_id", "creator_user_id", "created_at").select(
        "user_id", "first_touch", "last_touch"
    )


def keyword_families(users: DataFrame, keywords: Sequence[tuple[str, str]] = AGENT_KEYWORDS) -> DataFrame:
    """One row per (user, keyword found in user_agent); users with none get keyword NULL, family 'other'.

    The keyword list is a bounded literal, so the containment test is an array filter on each row
    rather than a join.
    """
    kw = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(f).alias("family")) for k, f in keywords])
    found = F.filter(kw, lambda e: F.coalesce(F.col("user_agent").contains(e["keyword"]), F.lit(False)))
    other = F.array(F.struct(F.lit(None).cast("string").alias("keyword"), F.lit("other").alias("family")))
    return users.select("user_id", F.explode(F.when(F.size(found) > 0, found).otherwise(other)).alias("e")).select(
        "user_id", "e.keyword", "e.family"
    )


def daily_requests(requests: DataFrame) -> DataFrame:
    """Requests and real requests per UTC date, each request id once."""
    real = F.coalesce(F.col("is_real"), F.lit(False))
    return (
        unique_requests(requests)
        .groupBy(utc_date("created_at").alias("request_date"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(real).alias("real_requests"))
    )


def tiered_rates(requests: DataFrame, tiers: Sequence[tuple[float, float]] = ((0.90, 0.02), (0.99, 0.03), (10.0, 0.04))) -> DataFrame:
    """Per revenue source: creators and the sum of rate(measure) * amount over its creators."""
    real = F.coalesce(F.col("is_real"), F.lit(False))
    per = (
        unique_requests(requests)
        .filter(F.col("creator_user_id").isNotNull())
        .groupBy("creator_user_id", "revenue_source")
        .agg(F.count(F.lit(1)).alias("amount"), F.count_if(real).alias("real"))
    )
    measure = F.col("real") / F.col("amount")
    rate = None
    for bound, r in tiers:
        rate = (F.when if rate is None else rate.when)(measure < F.lit(bound), F.lit(r))
    rate = rate.otherwise(F.lit(0.0))
    return per.groupBy("revenue_source").agg(
        F.count(F.lit(1)).alias("creators"), F.sum(rate * F.col("amount")).cast("double").alias("total")
    )


# --------------------------------------------------------------------------- jobs over tables


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def cleanse_users(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleansed user staging table and read it back."""
    path = f"{run_folder(spark, 'user_staging')}/users"
    cleanse(_t(spark, base, "app_users")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def masked_postal_codes(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed zips and their coarsened form."""
    return safe_zips(cleanse(_t(spark, base, "app_users")))


def apply_user_changes(spark: SparkSession, base: str) -> DataFrame:
    """Next user state from the change feed (updates only on real differences), written to a new path."""
    path = f"{run_folder(spark, 'user_changes')}/users"
    apply_changes(_t(spark, base, "app_users"), _t(spark, base, "user_updates")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_user_feed(spark: SparkSession, base: str) -> DataFrame:
    """User set after merging the change feed with delete, update and insert clauses."""
    path = f"{run_folder(spark, 'user_merge')}/users"
    merge_feed(_t(spark, base, "app_users"), _t(spark, base, "user_updates")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: Instant at which :func:`users_as_of` reconstructs the user table.
USERS_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def users_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The user table at a past instant, kept as a dated snapshot partition."""
    root = f"{run_folder(spark, 'user_snapshots')}/users"
    state = merge_feed(_t(spark, base, "app_users"), _t(spark, base, "user_updates"), as_of=USERS_AS_OF)
    label = USERS_AS_OF.strftime("%Y%m%dT%H%M%SZ")
    state.withColumn("as_of", F.lit(label)).write.partitionBy("as_of").mode("append").parquet(root)
    history = spark.read.parquet(root)
    return changes.snapshot_as_of(history, "as_of", label).drop("as_of")


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every user, so that any past state can be joined to."""
    return versions_of(_t(spark, base, "app_users"), _t(spark, base, "user_updates"))


def resume_mark(spark: SparkSession, base: str) -> DataFrame:
    """Request id from which the next activity refresh reads."""
    return resume_mark_of(_t(spark, base, "refresh_runs"))


def refresh_user_activity(spark: SparkSession, base: str) -> DataFrame:
    """First and last request time per user since the resume mark."""
    return refresh_activity(_t(spark, base, "app_users"), _t(spark, base, "user_requests"), _t(spark, base, "refresh_runs"))


def user_npi(spark: SparkSession, base: str) -> DataFrame:
    """National provider number per user through the identifier links."""
    return user_npis(_t(spark, base, "app_users"), _t(spark, base, "user_identifiers"))


def internal_user_flag(spark: SparkSession, base: str) -> DataFrame:
    """Internal and test account flags."""
    return internal_flags(_t(spark, base, "app_users"), _t(spark, base, "user_identifiers"))


def user_revenue_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue sources of each user's requests and the first by priority."""
    return revenue_flags(_t(spark, base, "user_requests"))


def user_category(spark: SparkSession, base: str) -> DataFrame:
    """One category per user by ordered rules."""
    return categorise(_t(spark, base, "app_users"), _t(spark, base, "user_identifiers"), _t(spark, base, "user_requests"))


def default_user_category(spark: SparkSession, base: str) -> DataFrame:
    """Users still without a category get the user-type default in one simultaneous update."""
    pre = categories_before_default(
        _t(spark, base, "app_users"), _t(spark, base, "user_identifiers"), _t(spark, base, "user_requests")
    ).select("user_id", "user_type_name", "category", F.lit(False).alias("defaulted"))
    updated = changes.update_where(
        pre, {"category": type_category(), "defaulted": F.lit(True)}, F.col("category").isNull()
    )
    return updated.select("user_id", "category", "defaulted")


def fill_state_from_zip(spark: SparkSession, base: str) -> DataFrame:
    """User state from the zip-prefix lookup."""
    return fill_states(cleanse(_t(spark, base, "app_users")))


def new_user_keys(spark: SparkSession, base: str) -> DataFrame:
    """Dense surrogate keys for existing and new users."""
    return surrogate_keys(_t(spark, base, "app_users"), _t(spark, base, "user_updates"))


def user_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Users breaking NOT NULL and CHECK rules, with the broken rule names."""
    return quality.constraint_violations(_t(spark, base, "app_users"), ["user_id"], user_rules())


#: Primary keys of the user-domain tables.
USER_DOMAIN_KEYS = (
    ("app_users", "user_id"),
    ("user_updates", "update_id"),
    ("user_identifiers", "link_id"),
    ("user_requests", "request_id"),
)


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    """NULL and repeated primary-key values across the user-domain tables."""
    parts = [quality.key_violations(_t(spark, base, t), k, t) for t, k in USER_DOMAIN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_column_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Rows and non-NULL values of every user column."""
    return quality.column_counts(_t(spark, base, "app_users"))


def user_request_totals(spark: SparkSession, base: str) -> DataFrame:
    """Requests, real requests and relay requests per user."""
    return request_totals(_t(spark, base, "user_requests"))


#: Date at which :func:`user_daily_request_rate` measures rates.
RATES_AS_OF = date(2026, 5, 1)


def user_daily_request_rate(spark: SparkSession, base: str) -> DataFrame:
    """Real and relay requests per day since the first request, as fixed-scale decimals."""
    return daily_rates(_t(spark, base, "user_requests"), RATES_AS_OF)


def cumulative_daily_requests(spark: SparkSession, base: str) -> DataFrame:
    """Daily request counts with running totals.

    The daily series has one row per date; its running sums use range pieces with offsets, like
    every running total in the library.
    """
    daily = daily_requests(_t(spark, base, "user_requests"))
    sums = stats.running_sums(daily, [], ["request_date"], ["requests", "real_requests"])
    return sums.select(
        "request_date",
        "requests",
        "real_requests",
        F.col("requests_running").cast("bigint").alias("cumulative_requests"),
        F.col("real_requests_running").cast("bigint").alias("cumulative_real"),
    )


def smoothed_daily_requests(spark: SparkSession, base: str) -> DataFrame:
    """Daily distinct requests from the first to the last date (0 on empty days), Savitzky-Golay smoothed (53 points, cubic)."""
    daily = daily_requests(_t(spark, base, "user_requests")).select("request_date", "requests")
    span = daily.agg(F.min("request_date").alias("lo"), F.max("request_date").alias("hi"))
    dates = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("request_date"), "lo")
    series = dates.join(daily, "request_date", "left").select(
        "request_date", F.datediff("request_date", "lo").alias("i"), F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )
    smoothed = windows.savgol_smooth(series, "i", "requests", 53, 3)
    return smoothed.select("request_date", "requests", "smoothed")


#: Per-creator features compared by :func:`request_feature_correlation`.
REQUEST_FEATURES = ("requests", "real_requests", "relay_requests", "active_days", "drugs")


def request_feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of per-creator request features."""
    real = F.coalesce(F.col("is_real"), F.lit(False))
    per = (
        unique_requests(_t(spark, base, "user_requests"))
        .filter(F.col("creator_user_id").isNotNull())
        .groupBy("creator_user_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(real).alias("real_requests"),
            F.count_if(real & is_relay()).alias("relay_requests"),
            F.count_distinct(utc_date("created_at")).alias("active_days"),
            F.count_distinct("drug_name").alias("drugs"),
        )
    )
    return stats.correlation_matrix(per, list(REQUEST_FEATURES))


def tiered_request_rates(spark: SparkSession, base: str) -> DataFrame:
    """Tiered rate times amount, summed per revenue source."""
    return tiered_rates(_t(spark, base, "user_requests"))


def current_statuses(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Requests whose status is brought up to the newest known one of their history.

    Requests without a usable history keep their status.  Changes at one time count by change id.
    """
    known = history.where("status IS NOT NULL AND changed_at IS NOT NULL AND request_id IS NOT NULL")
    newest = known.groupBy("request_id").agg(F.max(F.struct("changed_at", "change_id", F.lower(F.trim("status")).alias("status")))["status"].alias("status"))
    return changes.update_from(requests, newest, ["request_id"], {"status": F.col("s__status")})


def requests_with_current_status(spark: SparkSession, base: str) -> DataFrame:
    """The request table with each status taken from the newest entry of the status history."""
    return current_statuses(_t(spark, base, "user_requests"), _t(spark, base, "request_status_changes"))


def purge_cancelled_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests without the cancelled ones (unknown status stays)."""
    return changes.delete_where(_t(spark, base, "user_requests"), F.col("status") == "cancelled")


def add_run_column(spark: SparkSession, base: str) -> DataFrame:
    """Refresh runs with a nullable rows_loaded column after end_time."""
    return changes.add_column(_t(spark, base, "refresh_runs"), "rows_loaded", "bigint", after="end_time")


def request_generated_columns(spark: SparkSession, base: str) -> DataFrame:
    """Requests with stored calendar and channel values."""
    r = _t(spark, base, "user_requests")
    d = utc_date("created_at")
    return r.select(
        "request_id", "created_at", F.year(d).cast("int").alias("created_year"), d.alias("created_date"),
        is_relay().alias("relay"),
    )


def user_last_request(spark: SparkSession, base: str) -> DataFrame:
    """Latest request time per user as a correlated scalar subquery (decorrelated by the optimizer)."""
    return spark.sql(
        "SELECT u.user_id, (SELECT max(r.created_at) FROM {requests} r WHERE r.creator_user_id = u.user_id) "
        "AS last_request FROM {users} u",
        users=_t(spark, base, "app_users").select("user_id"),
        requests=_t(spark, base, "user_requests").select("creator_user_id", "created_at"),
    )


def agent_keyword_family(spark: SparkSession, base: str) -> DataFrame:
    """Client families from user-agent keywords."""
    return keyword_families(_t(spark, base, "app_users"))


def churn_by_category(updates: DataFrame, categories: DataFrame) -> DataFrame:
    """Per user category and UTC month: distinct users with a deletion in the change feed."""
    deleted = updates.where(F.lower(F.trim("op")) == "delete").select("user_id", F.trunc(utc_date("changed_at"), "MM").alias("month")).distinct()
    joined = deleted.join(categories.select("user_id", "category").distinct(), "user_id", "left")
    return joined.groupBy("category", "month").agg(F.count("user_id").alias("deleted_users"))


def user_churn_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Users deleted per month and category."""
    return churn_by_category(_t(spark, base, "user_updates"), user_category(spark, base))


#: Statuses, in lower case, that finish a request.
FINAL_STATUSES = ("approved", "denied", "cancelled")


def latency_by_source(requests: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Per revenue source: requests, finished ones, and mean, median and longest seconds to their final status.

    A request is finished if its latest status change is final; a reopened one is open again.
    """
    source = F.lower(F.rtrim("revenue_source")).alias("revenue_source")
    once = requests.groupBy("request_id").agg(F.min("created_at").alias("created_at"), F.min(source).alias("revenue_source"))
    latest = status_changes.groupBy("request_id").agg(F.max(F.struct("changed_at", "change_id", "status")).alias("last"))
    final = F.lower(F.trim("last.status")).isin(*FINAL_STATUSES)
    seconds = (F.unix_micros("last.changed_at") - F.unix_micros("created_at")) / 1_000_000
    timed = cut_lineage(once.join(latest, "request_id", "left").select("revenue_source", F.when(final, seconds).alias("seconds")))
    medians = exact_quantiles(timed, ["revenue_source"], "seconds", [0.5]).select(
        F.col("revenue_source").alias("of_source"), F.get("quantiles", F.lit(0)).alias("median_seconds"))
    totals = timed.groupBy("revenue_source").agg(
        F.count(F.lit(1)).alias("requests"), F.count("seconds").alias("finished"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"))
    return totals.join(medians, F.col("revenue_source").eqNullSafe(F.col("of_source")), "left").select(
        "revenue_source", "requests", "finished", "mean_seconds", "median_seconds", "max_seconds")


def request_latency_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Time from creation to final status per revenue source."""
    return latency_by_source(_t(spark, base, "user_requests"), _t(spark, base, "request_status_changes"))


def _digits(column: str) -> F.Column:
    return F.length(F.regexp_replace(column, "[^0-9]", ""))


def usable_contacts() -> dict[str, F.Column]:
    """Per contact column, when its value is usable."""
    return {"email": F.col("email").rlike("[^ ]"), "office_phone": _digits("office_phone") >= 10, "zip": _digits("zip") >= 5}


def fill_contacts(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Users whose unusable contact details take the newest usable value of the change feed.

    All other columns stay as they are; ``filled`` lists the columns that took a value, sorted.
    """
    usable = usable_contacts()
    newest = updates.where(F.lower(F.trim("op")) == "upsert").groupBy("user_id").agg(
        *[F.max(F.when(ok, F.struct("changed_at", "update_id", c)))[c].alias(f"new_{c}") for c, ok in usable.items()])
    joined = users.distinct().join(newest, "user_id", "left")
    takes = {c: ~F.coalesce(ok, F.lit(False)) & F.col(f"new_{c}").isNotNull() for c, ok in usable.items()}
    filled = F.array_compact(F.array(*[F.when(take, F.lit(c)) for c, take in takes.items()]))
    return joined.select(
        *[F.when(takes[c], F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in takes else F.col(c) for c in users.columns], filled.alias("filled"))


def fill_missing_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Write the user table with missing contact details filled from the change feed, and report them."""
    path = f"{run_folder(spark, 'user_contacts')}/users"
    fill_contacts(_t(spark, base, "app_users"), _t(spark, base, "user_updates")).write.parquet(path)
    return spark.read.parquet(path).select("user_id", "email", "zip", "office_phone", "filled")


def users_as_json(spark: SparkSession, base: str) -> DataFrame:
    """User rows as JSON objects (NULL fields omitted)."""
    u = _t(spark, base, "app_users")
    fields = ["user_id", "username", "display_name", "organization_name", "state", "email", "deleted"]
    return u.select("user_id", F.to_json(F.struct(*fields)).alias("doc"))


#: Columns of the exported user file.
EXPORT_COLUMNS = ("user_id", "username", "display_name", "organization_name", "user_type_name", "zip", "email", "phone", "deleted")


def export_users_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the cleansed staging table as exactly one CSV file with a header, read back as text."""
    path = f"{run_folder(spark, 'user_export')}/users_csv"
    write_single_csv(cleanse(_t(spark, base, "app_users")), path)
    return read_csv_strings(spark, path).select(*EXPORT_COLUMNS)


#: Columns whose changes make the dimension row 'updated'.
DIMENSION_TRACKED = (
    "username", "display_name", "organization_name", "user_type_name", "street", "city", "state", "zip", "safe_zip",
    "email", "phone", "fax", "referral_source", "referral_type", "software_vendor", "deleted", "deleted_on",
    "is_internal", "category", "category_rule", "npi", "first_touch", "last_touch", "requests", "real_requests",
    "relay_requests", "real_per_day", "relay_per_day",
)


def build_dimension(users: DataFrame, identifiers: DataFrame, requests: DataFrame, runs: DataFrame, as_of: date) -> DataFrame:
    """One reporting row per user: cleansed attributes, flags, category, identifiers, activity and rates."""
    staged = cleanse(users)
    states = fill_states(staged).select("user_id", F.col("state").alias("filled_state"))
    dim = (
        staged.join(states, "user_id", "left")
        .withColumn("state", F.col("filled_state"))
        .drop("filled_state")
        .withColumn("safe_zip", mask_postal("zip"))
        .join(internal_flags(users, identifiers).select("user_id", "is_internal"), "user_id", "left")
        .join(categorise(users, identifiers, requests).withColumnRenamed("rule", "category_rule"), "user_id", "left")
        .join(user_npis(users, identifiers).select("user_id", "npi"), "user_id", "left")
        .join(refresh_activity(users, requests, runs), "user_id", "left")
    )
    totals = request_totals(requests).withColumnRenamed("creator_user_id", "user_id")
    rates = daily_rates(requests, as_of).select(F.col("creator_user_id").alias("user_id"), "real_per_day", "relay_per_day")
    return dim.join(totals, "user_id", "left").join(rates, "user_id", "left")


def refresh_dimension(current: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Merge a freshly built dimension into the current one: update changed rows, insert new, keep the rest."""
    if current is None:
        current = fresh.limit(0)
    return changes.upsert_changed(current, fresh, ["user_id"], DIMENSION_TRACKED, blank_is_null=())


def updated_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    """The user table, all columns, after the latest upsert of every user in the change feed."""
    state = apply_changes(users, updates).drop("action")
    return state.join(users.drop(*TRACKED), "user_id", "left").select(*users.columns)


def refresh_user_dimension(spark: SparkSession, base: str, previous: DataFrame | None = None) -> DataFrame:
    """Nightly rebuild of the reporting user dimension, merged into the stored one.

    Applies the change feed to the users, cleanses them, fills states from zip prefixes, flags internal
    accounts, assigns categories, attaches provider numbers, refreshes activity from the resume mark,
    and adds request totals and daily rates.  ``previous`` is the result of the run before; without it,
    the dimension of the users before the change feed is built and stored first.  Only rows with a
    difference change; ``action`` tells which.  The next state is written to a new path and read back.
    """
    folder = run_folder(spark, "user_dimension")
    users = _t(spark, base, "app_users")
    others = [_t(spark, base, name) for name in ("user_identifiers", "user_requests", "refresh_runs")]
    if previous is None:
        refresh_dimension(None, build_dimension(users, *others, RATES_AS_OF)).write.parquet(f"{folder}/previous")
        previous = spark.read.parquet(f"{folder}/previous")
    now = cut_lineage(updated_users(users, _t(spark, base, "user_updates")))
    refresh_dimension(previous, build_dimension(now, *others, RATES_AS_OF)).write.parquet(f"{folder}/dimension")
    return spark.read.parquet(f"{folder}/dimension")


JOBS = (
    "requests_with_current_status",
    "user_churn_by_category",
    "request_latency_by_source",
    "fill_missing_contacts",
    "export_users_csv",
    "refresh_user_dimension",
    "cleanse_users",
    "masked_postal_codes",
    "apply_user_changes",
    "merge_user_feed",
    "users_as_of",
    "user_history",
    "resume_mark",
    "refresh_user_activity",
    "user_npi",
    "internal_user_flag",
    "user_revenue_category",
    "user_category",
    "default_user_category",
    "fill_state_from_zip",
    "new_user_keys",
    "user_constraint_violations",
    "duplicate_key_report",
    "user_column_completeness",
    "user_request_totals",
    "user_daily_request_rate",
    "cumulative_daily_requests",
    "tiered_request_rates",
    "smoothed_daily_requests",
    "request_feature_correlation",
    "purge_cancelled_requests",
    "add_run_column",
    "request_generated_columns",
    "user_last_request",
    "agent_keyword_family",
    "users_as_json",
)
