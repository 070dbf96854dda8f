"""Hotel offer operators: deduplication, price history, expiry and missing translations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.functions import parameters
from mailweave.functions.text import lookup_key
from mailweave.operators.definitions import SCOPE_COLUMNS, has_scope
from mailweave.operators.sequences import (
    latest_per_key,
    collapse_streaks,
    latest_by_row_id,
)
from mailweave.operators.skew import HotKeys, salted_join
from mailweave.workspace import materialize

OFFER_KEY = ["hotel_id", "locale", *SCOPE_COLUMNS]
DISPLAY_COLUMNS = ("hotel_name", "headline", "description", "image_url", "price")


def hotel_key() -> Column:
    """Build the hotel lookup key: the hotel id followed by the lowercased locale."""
    return lookup_key("hotel_id", "locale").alias("lookup_key")


def filter_valid_offers(df: DataFrame) -> DataFrame:
    """Keep rows that have a point of sale, hotel id and locale, and lowercase the locale."""
    has_complete_key = (
        has_scope() & F.col("hotel_id").isNotNull() & F.col("locale").isNotNull()
    )
    return df.filter(has_complete_key).withColumn("locale", F.lower("locale"))


def get_latest_offers(hotels: DataFrame, *columns: str) -> DataFrame:
    """Return ``row_id`` and `columns` of the latest row per point of sale, hotel and locale."""
    return latest_by_row_id(
        filter_valid_offers(hotels).select(*OFFER_KEY, "row_id", *columns), OFFER_KEY
    )


def compact(hotels: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per point of sale and lookup key, adding ``version_count``."""
    selected_columns = [
        *SCOPE_COLUMNS,
        hotel_key(),
        "row_id",
        *DISPLAY_COLUMNS,
        "valid_until",
    ]
    offers = hotels.filter(has_scope()).select(*selected_columns)
    version_count = F.count("*").alias("version_count")
    return latest_per_key(
        offers, ["lookup_key", *SCOPE_COLUMNS], ["row_id"], version_count
    ).select(*offers.columns, "version_count")


def find_overwritten_values(hotels: DataFrame) -> DataFrame:
    """Count superseded rows whose value differs from the latest row's, per offer and column."""
    offers = filter_valid_offers(hotels).select(
        *OFFER_KEY, "row_id", "updated_at", *DISPLAY_COLUMNS
    )
    latest_row = F.max_by(F.struct("row_id", "updated_at", *DISPLAY_COLUMNS), "row_id")
    multi_version_offers = (
        offers.groupBy(*OFFER_KEY)
        .agg(latest_row.alias("winner"), F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    is_newer = F.col("updated_at") > F.col("winner.updated_at")

    def build_overwrite_stats(col_name: str) -> Column:
        differs = ~F.col(col_name).eqNullSafe(F.col("winner")[col_name])
        return F.struct(
            F.lit(col_name).alias("col_name"),
            F.max("winner.row_id").alias("winner_row_id"),
            F.count_if(differs).alias("differing_rows"),
            F.count_if(differs & is_newer).alias("newer_rows"),
            F.bool_or(F.col("winner")[col_name].isNull()).alias("lost_to_null"),
        )

    return (
        salted_join(offers, multi_version_offers, OFFER_KEY, spread_by=["row_id"])
        .groupBy(*OFFER_KEY)
        .agg(F.array(*map(build_overwrite_stats, DISPLAY_COLUMNS)).alias("columns"))
        .select(*SCOPE_COLUMNS, "hotel_id", "locale", F.inline("columns"))
        .filter(F.col("differing_rows") > 0)
    )


def build_price_history(hotels: DataFrame) -> DataFrame:
    """Build the validity intervals of each offer's prices, based on ``updated_at``."""
    offers = filter_valid_offers(hotels).select(
        *OFFER_KEY, "updated_at", "row_id", "price"
    )
    price_updates = offers.groupBy(*OFFER_KEY, "updated_at").agg(
        F.max_by("price", "row_id").alias("price")
    )
    is_hot_key = HotKeys.find(offers, OFFER_KEY).slice_count() > 1
    day_bucket = F.when(is_hot_key, F.to_date("updated_at"))
    return collapse_streaks(
        price_updates, OFFER_KEY, ["updated_at"], "price", block=day_bucket
    ).select(
        *SCOPE_COLUMNS,
        "hotel_id",
        "locale",
        F.col("updated_at").alias("valid_from"),
        F.col("following.updated_at").alias("valid_to"),
        "price",
    )


def count_expired_offers_at_launch(hotels: DataFrame, launches: DataFrame) -> DataFrame:
    """For each run, count the offers in its point of sale that expired before its launch date.

    `launches` must have ``run_id``, ``launch_date`` and the scope columns. Offers and launches are
    aggregated to one row per point of sale and day, which avoids joining runs to individual offers.
    """
    launches = materialize(launches.select("run_id", "launch_date", *SCOPE_COLUMNS))
    expiry_days = get_latest_offers(hotels, "valid_until").select(
        *SCOPE_COLUMNS, F.col("valid_until").alias("day"), F.lit(1).alias("offers")
    )
    launch_days = launches.select(*SCOPE_COLUMNS, "launch_date", F.lit(0))
    daily_counts = (
        expiry_days.union(launch_days)
        .groupBy(*SCOPE_COLUMNS, "day")
        .agg(F.sum("offers").alias("offers"))
    )
    scope_window = Window.partitionBy(*SCOPE_COLUMNS)
    expiring_count = F.when(F.col("day").isNotNull(), F.col("offers")).otherwise(0)
    expiry_day = F.when(F.col("offers") > 0, F.col("day"))
    daily_stats = daily_counts.select(
        *SCOPE_COLUMNS,
        F.col("day").alias("launch_date"),
        F.sum("offers").over(scope_window).alias("offer_count"),
        (
            F.sum(expiring_count).over(scope_window.orderBy("day")) - expiring_count
        ).alias("expired"),
        F.sum(F.col("offers") - expiring_count).over(scope_window).alias("open_ended"),
        F.min(expiry_day)
        .over(scope_window.orderBy(F.desc("day")))
        .alias("next_expiry"),
    )
    return salted_join(
        launches, daily_stats, [*SCOPE_COLUMNS, "launch_date"], spread_by=["run_id"]
    ).select(
        "run_id", "launch_date", "offer_count", "expired", "open_ended", "next_expiry"
    )


def find_untranslated_hotels(
    hotels: DataFrame, scoped_requests: DataFrame
) -> DataFrame:
    """Find hotels that have no offer in one of their point of sale's mailing locales."""
    mailing_locales = (
        scoped_requests.select(
            *SCOPE_COLUMNS, parameters.mailing_locale().alias("locale")
        )
        .filter(F.col("locale").isNotNull())
        .distinct()
    )
    translations = (
        hotels.filter(has_scope() & F.col("hotel_id").isNotNull())
        .select(*SCOPE_COLUMNS, "hotel_id", F.lower("locale").alias("locale"))
        .distinct()
    )
    offered_hotels = translations.groupBy(*SCOPE_COLUMNS, "hotel_id").agg(
        F.count("locale").alias("other_locales")
    )
    required_translations = HotKeys.find(hotels, SCOPE_COLUMNS).join(
        offered_hotels, mailing_locales, SCOPE_COLUMNS, spread_by=["hotel_id"]
    )
    return required_translations.join(
        translations, translations.columns, "left_anti"
    ).select(*SCOPE_COLUMNS, "locale", "hotel_id", "other_locales")
