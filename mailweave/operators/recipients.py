"""Join recipients to the lookup content that their campaign requires.

Recipients are joined to the deduplicated rows of each lookup (``winners``) rather than to the
entries, which repeat those rows for every run and variable.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.functions.text import (
    READABLE_SEPARATOR,
    is_blank,
    concat_key_parts,
    split_names,
)
from mailweave.operators.definitions import SCOPE_COLUMNS, Definitions
from mailweave.operators.key_filter import prefilter_by_keys
from mailweave.operators.lookups import (
    ENTRY_COLUMNS,
    LOOKUP_ID_COLUMNS,
    LOOKUP_ROW_KEY,
    Lookups,
    Measure,
    explode_entries,
)
from mailweave.operators.sequences import top_n_per_group, latest_by_row_id
from mailweave.operators.skew import HotKeys
from mailweave.workspace import materialize

CAMPAIGN_KEY = ["run_id", "campaign_id"]
MODULE_KEY = ["run_id", "module_id"]
MISSING_KEYS_PER_SITE = 20
PROOFS_PER_STRATUM = 3


class Audience:
    """The recipients in `travelers` together with the lookups of their campaigns.

    Attributes:
        needs: Content requirements, with one row per run, campaign and served spec in one of the
            campaign's modules.
    """

    winner_key = LOOKUP_ROW_KEY

    def __init__(
        self, travelers: DataFrame, definitions: Definitions, lookups: Lookups
    ):
        self.travelers = travelers
        self.definitions = definitions
        self.lookups = lookups
        self.hot_campaigns = HotKeys.find(travelers, CAMPAIGN_KEY)
        campaign_modules = definitions.active.select(
            *CAMPAIGN_KEY, "module_id"
        ).distinct()
        hot_modules = definitions.hot_parts(campaign_modules, MODULE_KEY)
        requirements = definitions.hot_parts(lookups.specs, MODULE_KEY).join(
            lookups.specs,
            campaign_modules,
            MODULE_KEY,
            spread_by=["content_id"],
            hot_in_small=hot_modules,
        )
        self.needs = materialize(
            requirements.select(
                *CAMPAIGN_KEY, "content_id", *LOOKUP_ID_COLUMNS, "columns"
            )
        )

    def narrowed_to(self, recipients: DataFrame) -> Audience:
        """Return a copy of this audience filtered to the ``recipient_id`` values in `recipients`."""
        audience = copy(self)
        audience.travelers = materialize(
            self.travelers.join(recipients, "recipient_id", "semi")
        )
        return audience

    def asks(
        self, requirements: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Join each recipient to their campaign's `requirements` and add the ``lookup_key``.

        `extra_cols` lists additional recipient columns to include in the result.
        """
        return self._asks_of(self.travelers, requirements, extra_cols)

    def winners(self, measure: Measure = lambda text: text) -> DataFrame:
        """Return the ``values`` for each `winner_key`, with `measure` applied to each value."""
        return self.lookups.winners(measure=measure)

    def look_up(
        self,
        requirements: DataFrame,
        lookup_rows: DataFrame,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Left join the result of `asks` to `lookup_rows`; ``values`` is null for unmatched keys."""
        join_keys = self.winner_key
        hot_keys = HotKeys.find(
            self.travelers, join_keys, lambda df: self._asks_of(df, requirements)
        )
        lookup_requests = self.asks(requirements, extra_cols)
        return hot_keys.join(
            lookup_requests, lookup_rows, join_keys, "left", spread_by=["recipient_id"]
        )

    def content(self) -> DataFrame:
        """Return one row per recipient and required content column, including unmatched ones."""
        return explode_entries(self.look_up(self.needs, self.winners())).select(
            "recipient_id",
            "run_id",
            "content_id",
            "col_name",
            "lookup_key",
            F.col("values").isNotNull().alias("matched"),
            "col_value",
        )

    def hit_rates(self) -> DataFrame:
        """Count recipients with a null key, a lookup hit or a miss, per run and content id."""
        available_keys = self.lookups.keys().withColumn("found", F.lit(True))
        recipient_counts = self._demand("content_id").join(
            available_keys, LOOKUP_ROW_KEY, "left"
        )
        recipients = F.sum("recipients")
        null_keys = F.sum(
            F.when(F.col("lookup_key").isNull(), F.col("recipients")).otherwise(0)
        )
        hits = F.sum(F.when(F.col("found"), F.col("recipients")).otherwise(0))
        return recipient_counts.groupBy("run_id", "content_id").agg(
            recipients.alias("recipients"),
            null_keys.alias("null_keys"),
            hits.alias("hits"),
            (recipients - null_keys - hits).alias("misses"),
            (hits / recipients).alias("hit_rate"),
        )

    def most_missed_keys(self, limit: int = MISSING_KEYS_PER_SITE) -> DataFrame:
        """Return the top `limit` unmatched keys per site and table, ranked by recipient count."""
        group_cols = ["tpid", "table_name"]
        unmatched = (
            self._demand()
            .filter(F.col("lookup_key").isNotNull())
            .join(self.lookups.keys(), LOOKUP_ROW_KEY, "left_anti")
            .groupBy(*group_cols, "key_cols", "lookup_key")
            .agg(
                F.sum("recipients").alias("recipients"), F.count("*").alias("run_count")
            )
        )
        order_by = [F.desc("recipients"), "key_cols", "lookup_key"]
        return top_n_per_group(
            unmatched, group_cols, order_by, limit, "rank_no"
        ).select(
            *group_cols, "rank_no", "key_cols", "lookup_key", "recipients", "run_count"
        )

    def requested_entries(self) -> DataFrame:
        """Return the entries requested by at least one recipient, with their recipient counts."""
        matched = self._demand("content_id", "columns").join(
            self.lookups.winners(), LOOKUP_ROW_KEY
        )
        return explode_entries(matched).select(*ENTRY_COLUMNS, "recipients")

    def misdirected(self) -> DataFrame:
        """Return the recipients matched to the wrong row because of a composite key collision.

        Keys collide when different parts concatenate to the same string, e.g. (1, 23) and (12, 3).
        """
        candidates = self.lookups.candidates(keep=["key_pieces"]).select(
            *LOOKUP_ROW_KEY, "row_id", F.col("key_pieces").alias("row_pieces")
        )
        composite_requirements = self.needs.filter(F.size(split_names("key_cols")) > 1)
        joined = self.look_up(
            composite_requirements, latest_by_row_id(candidates, LOOKUP_ROW_KEY)
        )
        return joined.filter(F.col("key_pieces") != F.col("row_pieces")).select(
            "recipient_id",
            "run_id",
            "content_id",
            concat_key_parts("key_pieces", READABLE_SEPARATOR).alias("asked_for"),
            concat_key_parts("row_pieces", READABLE_SEPARATOR).alias("shown"),
            "row_id",
        )

    def send_decisions(self, published_runs: DataFrame) -> DataFrame:
        """Return 'send' or a suppression reason per recipient, with any content id that caused it."""
        blank_flags = self.winners(measure=is_blank)
        has_content_issue = F.exists(
            "columns",
            lambda column: F.coalesce(F.get("values", column["slot"]), F.lit(True)),
        )
        # Missing content sorts before empty content, so min() gives it precedence.
        issue = F.struct(F.col("values").isNotNull().alias("matched"), "content_id")
        first_issues = (
            self.look_up(self.needs, blank_flags)
            .filter(has_content_issue)
            .groupBy("recipient_id")
            .agg(F.min(issue).alias("hole"))
        )
        recipients = self.travelers.select("recipient_id", *CAMPAIGN_KEY).distinct()
        runs = published_runs.select("run_id", F.lit(True).alias("published"))
        campaigns = self.definitions.active.select(
            *CAMPAIGN_KEY, F.lit(True).alias("known")
        ).distinct()
        with_run = HotKeys.find(self.travelers, ["run_id"]).join(
            recipients, runs, ["run_id"], "left", spread_by=["recipient_id"]
        )
        with_campaign = self.hot_campaigns.join(
            with_run, campaigns, CAMPAIGN_KEY, "left", spread_by=["recipient_id"]
        )
        decision = (
            F.when(F.col("published").isNull(), "run_failed")
            .when(F.col("known").isNull(), "no_campaign")
            .when(~F.col("hole.matched"), "missing_content")
            .when(F.col("hole.matched"), "empty_content")
            .otherwise("send")
        )
        return with_campaign.join(first_issues, "recipient_id", "left").select(
            "recipient_id",
            "run_id",
            decision.alias("decision"),
            F.when(F.col("published"), F.col("hole.content_id")).alias(
                "first_content_id"
            ),
        )

    def _asks_of(
        self, df: DataFrame, requirements: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        selected_cols = dict.fromkeys(["recipient_id", *CAMPAIGN_KEY, *extra_cols])
        recipients = df.select(
            *selected_cols, self.lookups.key_texts(df.columns)
        ).distinct()
        lookup_requests = self.hot_campaigns.join(
            recipients,
            self.lookups.with_key_places(requirements),
            CAMPAIGN_KEY,
            spread_by=["recipient_id"],
            hot_in_small=self.definitions.hot_parts(requirements, CAMPAIGN_KEY),
            on_all_cores=True,
        )
        return self.lookups.with_lookup_key(lookup_requests)

    def _demand(self, *extra_cols: str) -> DataFrame:
        """Count ``recipients`` by run, lookup, key and any `extra_cols` from `needs`."""
        requirements = self.needs.select(
            *CAMPAIGN_KEY, *LOOKUP_ID_COLUMNS, *extra_cols
        ).distinct()
        return (
            self.asks(requirements)
            .groupBy("run_id", *LOOKUP_ROW_KEY, *extra_cols)
            .agg(F.count("*").alias("recipients"))
        )


class PublishedAudience(Audience):
    """An audience that uses the published `entries` of its runs instead of the current content."""

    winner_key = ["lookup_key", "run_id", "content_id"]

    def __init__(
        self,
        travelers: DataFrame,
        definitions: Definitions,
        lookups: Lookups,
        entries: DataFrame,
    ):
        super().__init__(travelers, definitions, lookups)
        requested_keys = materialize(
            self.asks(self.needs).select(*self.winner_key, "columns").distinct()
        )
        entries = prefilter_by_keys(entries, requested_keys, ["run_id", "lookup_key"])
        slot = F.try_element_at(F.map_from_entries("columns"), F.col("col_name"))
        values = (
            F.max(F.when(slot == index, F.col("col_value"))) for index in lookups.slots
        )
        grouped = entries.join(requested_keys, self.winner_key).groupBy(
            *self.winner_key
        )
        self._published = materialize(grouped.agg(F.array(*values).alias("values")))

    def winners(self, measure: Measure = lambda text: text) -> DataFrame:
        return self._published.withColumn("values", F.transform("values", measure))


def get_recipient_offer_keys(travelers: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return distinct recipients with their offer join keys: scope, hotel and lowercase locale."""
    recipients = travelers.select(
        "recipient_id", "run_id", "hotel_id", F.lower("locale").alias("locale")
    ).distinct()
    return HotKeys.find(travelers, ["run_id"]).join(
        recipients,
        scopes.select("run_id", *SCOPE_COLUMNS),
        ["run_id"],
        "left",
        spread_by=["recipient_id"],
    )


def sample_proof_recipients(
    travelers: DataFrame, seed: int = 0, sample_size: int = PROOFS_PER_STRATUM
) -> DataFrame:
    """Randomly sample `sample_size` recipients per run, campaign and tier, without replacement.

    Recipients are ordered by a seeded hash of their id, so the sample is uniform within each
    stratum and independent of row order.
    """
    # Joining on a struct is null-safe, so a null tier remains its own stratum.
    stratum = F.struct(*CAMPAIGN_KEY, "tier").alias("stratum")
    recipients = (
        travelers.filter(F.col("campaign_id").isNotNull())
        .select("recipient_id", *CAMPAIGN_KEY, "tier")
        .distinct()
    )
    sort_hash = F.xxhash64(F.lit(seed), "recipient_id")
    sampled = top_n_per_group(
        recipients,
        [*CAMPAIGN_KEY, "tier"],
        [sort_hash, "recipient_id"],
        sample_size,
        "pick_no",
    )
    stratum_sizes = (
        recipients.groupBy(*CAMPAIGN_KEY, "tier").count().select(stratum, "count")
    )
    return (
        sampled.select(stratum, "pick_no", "recipient_id")
        .join(stratum_sizes, "stratum")
        .select(
            "stratum.*", "pick_no", F.col("count").alias("stratum_size"), "recipient_id"
        )
    )
