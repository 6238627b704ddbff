"""Table validation: each batch is split into accepted and rejected rows.

Every function takes the raw batch (and the accepted rows of the parent
tables it refers to) and returns the batch with three added columns:

- ``rules``: sorted names of the rules the row breaks (empty when accepted);
- ``status``: ``accepted`` or ``rejected``;
- canonical forms of enumerated columns (``*_canonical``) where relevant.

Row rules are plain column expressions; reference rules are left joins to the
accepted parent keys; uniqueness and quota rules run only on rows that break
nothing else, so a rejected row never takes a value or a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger import schema as S
from viewledger.functions.text import canonical_enum, collated
from viewledger.operators.identity import resolve_unique_identities
from viewledger.operators.keys import drop_copies, first_wins, mark_known, number_within
from viewledger.operators.rules import (
    add_rules,
    any_null,
    longer_than,
    outside,
    rule_list,
    with_status,
)


def _clean(rules: str = "rules") -> Column:
    return F.size(F.col(rules)) == 0


def validate_studios(studios: DataFrame) -> DataFrame:
    df = studios.withColumn("rules", rule_list([
        ("required", any_null("studio_name", "contract_active")),
        ("too_long", longer_than(S.TEXT_LIMITS["studios"])),
    ]))
    df = first_wins(df, "studio_id", {"_name_key": collated("studio_name")}, _clean(), "_first")
    df = df.withColumn("rules", add_rules(F.col("rules"), [
        ("duplicate_name", _clean() & (F.col("_first") < F.col("studio_id"))),
    ])).drop("_first")
    return with_status(df)


def validate_titles(titles: DataFrame, accepted_studios: DataFrame) -> DataFrame:
    df = titles.withColumn("kind_canonical", canonical_enum("kind", S.TITLE_KINDS))
    df = mark_known(df, "studio_id", accepted_studios, "studio_id", "_studio_ok")
    df = df.withColumn("rules", rule_list([
        ("required", any_null("studio_id", "title_name", "kind", "rating", "release_year",
                              "active")),
        ("too_long", longer_than(S.TEXT_LIMITS["titles"])),
        ("bad_enum", F.col("kind").isNotNull() & F.col("kind_canonical").isNull()),
        ("out_of_range", outside("rating", 0, S.UINT8_MAX)
         | outside("release_year", 0, S.UINT16_MAX)),
        ("unknown_studio", ~F.col("_studio_ok")),
    ])).drop("_studio_ok")
    return with_status(df)


def _validate_subtype(rows: DataFrame, id_col: str, accepted_titles: DataFrame, kind: str,
                      ranges: list[tuple[str, int, int]]) -> DataFrame:
    kinds = accepted_titles.select(F.col("title_id").alias("_tid"),
                                   F.col("kind_canonical").alias("_title_kind"))
    df = rows.join(kinds, rows[id_col] == kinds["_tid"], "left")
    out_of_range = F.lit(False)
    for c, lo, hi in ranges:
        out_of_range = out_of_range | outside(c, lo, hi)
    df = df.withColumn("rules", rule_list([
        ("required", any_null(*[c for c, _, _ in ranges])),
        ("out_of_range", out_of_range),
        ("wrong_subtype", F.coalesce(F.col("_title_kind") != F.lit(kind), F.lit(True))),
    ])).drop("_tid", "_title_kind")
    return with_status(df)


def validate_movies(movies: DataFrame, accepted_titles: DataFrame) -> DataFrame:
    return _validate_subtype(movies, "movie_id", accepted_titles, "FILME",
                             [("duration_s", 0, S.UINT32_MAX)])


def validate_series(series: DataFrame, accepted_titles: DataFrame) -> DataFrame:
    return _validate_subtype(series, "series_id", accepted_titles, "SERIE",
                             [("season_count", 0, S.UINT16_MAX)])


def validate_episodes(episodes: DataFrame, accepted_series: DataFrame) -> DataFrame:
    df = mark_known(episodes, "series_id", accepted_series, "series_id", "_series_ok")
    df = df.withColumn("rules", rule_list([
        ("required", any_null("episode_id", "series_id", "season_no", "episode_no",
                              "episode_name", "duration_s")),
        ("too_long", longer_than(S.TEXT_LIMITS["episodes"])),
        ("out_of_range", outside("season_no", 0, S.UINT16_MAX)
         | outside("episode_no", 0, S.UINT16_MAX) | outside("duration_s", 0, S.UINT32_MAX)),
        ("unknown_series", ~F.col("_series_ok")),
    ])).drop("_series_ok")
    df = first_wins(df, "episode_id", {"_s": F.col("series_id"), "_sn": F.col("season_no"),
                                       "_en": F.col("episode_no")}, _clean(), "_first")
    df = df.withColumn("rules", add_rules(F.col("rules"), [
        ("duplicate_number", _clean() & (F.col("_first") < F.col("episode_id"))),
    ])).drop("_first")
    return with_status(df)


def subscriber_row_rules(df: DataFrame) -> DataFrame:
    """Row-level subscriber rules (everything but email and tax id uniqueness)."""
    df = df.withColumns({
        "payment_method_canonical": canonical_enum("payment_method", S.PAYMENT_METHODS),
        "status_canonical": canonical_enum("status", S.SUBSCRIPTION_STATUSES),
        "status_given": F.col("status"),
    })
    return df.withColumn("rules", rule_list([
        ("required", any_null(*[f.name for f in S.RAW_SCHEMAS["subscribers"].fields])),
        ("too_long", longer_than(S.TEXT_LIMITS["subscribers"])),
        ("bad_enum", (F.col("payment_method").isNotNull()
                      & F.col("payment_method_canonical").isNull())
         | (F.col("status").isNotNull() & F.col("status_canonical").isNull())),
        ("bad_state", F.char_length(F.rtrim(F.col("state"))) != F.lit(2)),
        ("negative_balance", F.col("balance") < F.lit(0)),
    ]))


def validate_subscribers(subscribers: DataFrame) -> DataFrame:
    df = subscriber_row_rules(subscribers)
    clean = df.where(_clean()).select("subscriber_id", "email", "tax_id")
    identities = resolve_unique_identities(clean).select(
        "subscriber_id", F.col("dup_email").alias("_dup_e"), F.col("dup_tax").alias("_dup_t"))
    df = df.join(identities, "subscriber_id", "left")
    df = df.withColumn("rules", add_rules(F.col("rules"), [
        ("duplicate_email", F.coalesce(F.col("_dup_e"), F.lit(False))),
        ("duplicate_tax_id", F.coalesce(F.col("_dup_t"), F.lit(False))),
    ])).drop("_dup_e", "_dup_t")
    return with_status(df)


# Order in which profiles arrive and take the slots of their subscriber.
ARRIVAL = ("created_at", "profile_id")


def profile_row_rules(profiles: DataFrame, accepted_subscribers: DataFrame) -> DataFrame:
    """Profile rules other than the five-profile quota."""
    df = mark_known(profiles, "subscriber_id", accepted_subscribers, "subscriber_id", "_sub_ok")
    return df.withColumn("rules", rule_list([
        ("required", any_null("subscriber_id", "display_name", "birth_date", "is_kids",
                              "max_rating", "created_at")),
        ("too_long", longer_than(S.TEXT_LIMITS["profiles"])),
        ("out_of_range", outside("max_rating", 0, S.UINT8_MAX)),
        ("unknown_subscriber", ~F.col("_sub_ok")),
    ])).drop("_sub_ok")


def first_arrivals(rows: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` profiles of each subscriber, in arrival order.

    With a limit on the row number, Spark drops later arrivals before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy("subscriber_id").orderBy(*ARRIVAL))
    return rows.withColumn("slot", place).where(F.col("slot") <= limit)


def quota_slots(rows: DataFrame, existing_counts: DataFrame | None = None) -> DataFrame:
    """Adds ``slot``: arrival position among the subscriber's profiles, from 1.

    Arrival order is (``created_at``, ``profile_id``).  ``existing_counts``
    (``subscriber_id, existing``) shifts the slots by profiles already stored.
    """
    out = number_within(rows, "subscriber_id", F.date_trunc("day", "created_at"), ARRIVAL, "slot")
    if existing_counts is not None:
        out = (out.join(existing_counts, "subscriber_id", "left")
               .withColumn("slot", (F.col("slot") + F.coalesce("existing", F.lit(0))).cast("int"))
               .drop("existing"))
    return out.withColumn("slot", F.col("slot").cast("int"))


def validate_profiles(profiles: DataFrame, accepted_subscribers: DataFrame,
                      limit: int = S.MAX_PROFILES_PER_SUBSCRIBER) -> DataFrame:
    df = profile_row_rules(profiles, accepted_subscribers)
    admitted = first_arrivals(df.where(_clean()).select("profile_id", "subscriber_id", "created_at"), limit)
    df = df.join(admitted.select("profile_id", "slot"), "profile_id", "left")
    df = df.withColumn("rules", add_rules(F.col("rules"), [("over_quota", _clean() & F.col("slot").isNull())]))
    return with_status(df)


def _item_rules(df: DataFrame) -> list[tuple[str, Column]]:
    one_item = F.col("movie_id").isNull() != F.col("episode_id").isNull()
    unknown_item = one_item & (
        (F.col("movie_id").isNotNull() & ~F.coalesce(F.col("_movie_ok"), F.lit(False)))
        | (F.col("episode_id").isNotNull() & ~F.coalesce(F.col("_episode_ok"), F.lit(False))))
    return [("item_count", ~one_item), ("unknown_item", unknown_item)]


def validate_progress(progress: DataFrame, accepted_profiles: DataFrame,
                      accepted_movies: DataFrame, accepted_episodes: DataFrame,
                      deduplicate: bool = True) -> DataFrame:
    df = mark_known(progress, "profile_id", accepted_profiles, "profile_id", "_profile_ok")
    if deduplicate:
        # Copies have the same profile, so they meet without another shuffle.
        df = df.dropDuplicates(["profile_id", "seq"])
    df = mark_known(df, "movie_id", accepted_movies, "movie_id", "_movie_ok")
    df = mark_known(df, "episode_id", accepted_episodes, "episode_id", "_episode_ok")
    df = df.withColumn("rules", rule_list([
        ("required", any_null("event_ts", "profile_id", "position_s", "completed")),
        ("out_of_range", outside("position_s", 0, S.UINT32_MAX)),
        ("unknown_profile", ~F.col("_profile_ok")),
        *_item_rules(df),
    ])).drop("_profile_ok", "_movie_ok", "_episode_ok")
    return with_status(df)


def validate_plays(plays: DataFrame, accepted_profiles: DataFrame,
                   accepted_movies: DataFrame, accepted_episodes: DataFrame,
                   deduplicate: bool = True) -> DataFrame:
    df = mark_known(plays, "profile_id", accepted_profiles, "profile_id", "_profile_ok")
    if deduplicate:
        # Copies have the same profile, so they meet without another shuffle.
        df = df.dropDuplicates(["profile_id", "play_id"])
    df = df.withColumn("device_canonical", canonical_enum("device", S.DEVICES))
    df = mark_known(df, "movie_id", accepted_movies, "movie_id", "_movie_ok")
    df = mark_known(df, "episode_id", accepted_episodes, "episode_id", "_episode_ok")
    df = df.withColumn("rules", rule_list([
        ("required", any_null("profile_id", "ip", "device", "event_at")),
        ("too_long", longer_than(S.TEXT_LIMITS["plays"])),
        ("bad_enum", F.col("device").isNotNull() & F.col("device_canonical").isNull()),
        ("unknown_profile", ~F.col("_profile_ok")),
        *_item_rules(df),
    ])).drop("_profile_ok", "_movie_ok", "_episode_ok")
    return with_status(df)


def validate_payments(payments: DataFrame, accepted_subscribers: DataFrame,
                      deduplicate: bool = True) -> DataFrame:
    df = drop_copies(payments, "seq") if deduplicate else payments
    df = df.withColumn("kind_canonical", canonical_enum("kind", S.TRANSACTION_KINDS))
    df = mark_known(df, "subscriber_id", accepted_subscribers, "subscriber_id", "_sub_ok")
    df = df.withColumn("rules", rule_list([
        ("required", any_null("subscriber_id", "kind", "amount", "recorded_at")),
        ("bad_enum", F.col("kind").isNotNull() & F.col("kind_canonical").isNull()),
        ("not_positive", F.col("amount") <= F.lit(0)),
        ("too_long", longer_than(S.TEXT_LIMITS["payments"])),
        ("unknown_subscriber", ~F.col("_sub_ok")),
    ])).drop("_sub_ok")
    return with_status(df)


def validate_subscriber_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Check a new batch against the subscribers already stored.

    An id, email or tax id held by a stored row is taken, as is one held by
    an accepted earlier row of the batch (in id order).  A batch row that
    clashes with a stored value is refused and reserves nothing; the rest
    resolve among themselves as in ``validate_subscribers``.
    """
    df = subscriber_row_rules(batch)
    stored_ids = existing.select("subscriber_id").withColumn("_stored", F.lit(True))
    df = df.join(stored_ids, "subscriber_id", "left").withColumn(
        "rules", add_rules(F.col("rules"), [("duplicate_id", F.col("_stored"))])).drop("_stored")
    stored_e = existing.select(collated("email").alias("_ek")).distinct() \
        .withColumn("_stored_e", F.lit(True))
    stored_t = existing.select(collated("tax_id").alias("_tk")).distinct() \
        .withColumn("_stored_t", F.lit(True))
    keyed = (df.withColumns({"_ek": collated("email"), "_tk": collated("tax_id")})
             .join(stored_e, "_ek", "left").join(stored_t, "_tk", "left"))
    clean = keyed.where(_clean())
    free = clean.where(F.col("_stored_e").isNull() & F.col("_stored_t").isNull())
    resolved = resolve_unique_identities(free.select("subscriber_id", "email", "tax_id")).select(
        "subscriber_id", "accepted")
    winners = resolved.where("accepted").join(keyed.select("subscriber_id", "_ek", "_tk"),
                                              "subscriber_id")
    first_e = winners.groupBy("_ek").agg(F.min("subscriber_id").alias("_acc_e"))
    first_t = winners.groupBy("_tk").agg(F.min("subscriber_id").alias("_acc_t"))
    out = (keyed.join(resolved, "subscriber_id", "left")
           .join(first_e, "_ek", "left").join(first_t, "_tk", "left"))
    refused = _clean() & ~F.coalesce(F.col("accepted"), F.lit(False))
    out = out.withColumn("rules", add_rules(F.col("rules"), [
        ("duplicate_email", refused & (F.col("_stored_e").isNotNull()
                                       | F.coalesce(F.col("_acc_e") < F.col("subscriber_id"),
                                                    F.lit(False)))),
        ("duplicate_tax_id", refused & (F.col("_stored_t").isNotNull()
                                        | F.coalesce(F.col("_acc_t") < F.col("subscriber_id"),
                                                     F.lit(False)))),
    ]))
    return with_status(out.drop("_ek", "_tk", "_stored_e", "_stored_t", "accepted", "_acc_e",
                                "_acc_t"))


def validate_profile_batch(existing: DataFrame, batch: DataFrame,
                           accepted_subscribers: DataFrame,
                           limit: int = S.MAX_PROFILES_PER_SUBSCRIBER) -> DataFrame:
    """Check a new batch of profiles against the profiles already stored.

    A stored ``profile_id`` breaks ``duplicate_id``; for the quota, a
    subscriber's stored profiles count first, then the batch's admitted
    rows in arrival order.
    """
    df = profile_row_rules(batch, accepted_subscribers)
    stored_ids = existing.select("profile_id").withColumn("_stored", F.lit(True))
    df = df.join(stored_ids, "profile_id", "left").withColumn(
        "rules", add_rules(F.col("rules"), [("duplicate_id", F.col("_stored"))])).drop("_stored")
    counts = existing.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("existing"))
    slots = quota_slots(df.where(_clean()).select("profile_id", "subscriber_id", "created_at"),
                        counts)
    df = df.join(slots.select("profile_id", "slot"), "profile_id", "left")
    df = df.withColumn("rules", add_rules(F.col("rules"), [
        ("over_quota", F.coalesce(F.col("slot") > F.lit(limit), F.lit(False))),
    ]))
    return with_status(df)
