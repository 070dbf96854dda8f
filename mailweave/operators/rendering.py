"""Render campaign templates for each recipient.

Each template is parsed once per campaign. Rendering then takes one lookup and one concatenation
per recipient, so substituted values are never scanned for placeholders or escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions import templates
from mailweave.functions.text import as_text, select_by_name
from mailweave.operators.definitions import parse_definitions
from mailweave.operators.lookups import LOOKUP_ID_COLUMNS
from mailweave.operators.recipients import CAMPAIGN_KEY, Audience
from mailweave.workspace import materialize

VARIABLE_KEY = [*CAMPAIGN_KEY, "module_id", "var_position"]


def render_templates(audience: Audience) -> DataFrame:
    """Render each template per recipient; ``unresolved`` counts placeholders without a value."""
    parsed_templates = materialize(_parse_templates(audience))
    fields = _referenced_fields(parsed_templates, audience.travelers)
    needs_content = F.col("table_name").isNotNull()
    with_content = _with_placeholder_values(
        audience, parsed_templates.filter(needs_content), fields
    )
    without_content = audience.asks(parsed_templates.filter(~needs_content), fields)

    field_values = {name.lower(): as_text(name) for name in fields}

    def resolve_placeholder(placeholder: Column) -> Column:
        return F.coalesce(
            F.get("values", placeholder["slot"]),
            select_by_name(placeholder["field"], field_values),
        )

    segments = F.zip_with(
        "texts", "fillings", lambda text, value: F.concat_ws("", text, value)
    )
    unresolved_count = F.size("fillings") - F.size(F.array_compact("fillings"))
    return (
        with_content.unionByName(without_content, allowMissingColumns=True)
        .withColumn("fillings", F.transform("blanks", resolve_placeholder))
        .select(
            "recipient_id",
            "module_id",
            "var_position",
            F.array_join(segments, "").alias("rendered"),
            unresolved_count.alias("unresolved"),
        )
    )


def _with_placeholder_values(
    audience: Audience, parsed_templates: DataFrame, fields: list[str]
) -> DataFrame:
    """Join recipients to their `parsed_templates` and the lookup ``values`` for the placeholders.

    Each lookup is resolved once per recipient. The templates are joined last to avoid shuffling a
    copy of them for every recipient.
    """
    join_keys = list(
        dict.fromkeys([*CAMPAIGN_KEY, *LOOKUP_ID_COLUMNS, *audience.winner_key])
    )
    join_keys.remove("lookup_key")
    slots = F.array_distinct(F.flatten(F.collect_set("blanks.slot"))).alias("slots")
    requirements = materialize(parsed_templates.groupBy(*join_keys).agg(slots))
    referenced_values = (
        F.when(F.array_contains("slots", index), F.get("values", index))
        for index in audience.lookups.slots
    )
    recipient_values = audience.look_up(
        requirements, audience.winners(), fields
    ).select(
        *dict.fromkeys(["recipient_id", *join_keys, *fields]),
        F.array(*referenced_values).alias("values"),
    )
    template_hot_keys = audience.definitions.hot_parts(parsed_templates, CAMPAIGN_KEY)
    return audience.hot_campaigns.join(
        recipient_values,
        parsed_templates,
        join_keys,
        spread_by=["recipient_id"],
        hot_in_small=template_hot_keys,
    )


def _parse_templates(audience: Audience) -> DataFrame:
    """Parse one template per campaign and variable, and attach its lookup.

    ``texts`` holds the literal segments and ``blanks`` the placeholders between them. A placeholder
    references a recipient ``field``, a lookup ``slot``, or neither.
    """
    sort_key = F.struct(
        "var_structure", F.isnull("var_source").alias("no_source"), "var_source"
    )
    deduplicated = (
        audience.definitions.active.filter(F.col("var_structure").isNotNull())
        .groupBy(*VARIABLE_KEY)
        .agg(F.min(sort_key).alias("chosen"))
        .select(*VARIABLE_KEY, "chosen.*")
    )
    with_lookups = (
        parse_definitions(deduplicated)
        .select(
            *VARIABLE_KEY, "var_structure", templates.content_id().alias("content_id")
        )
        .join(audience.needs, [*CAMPAIGN_KEY, "content_id"], "left")
        .withColumn("slot_of", F.map_from_entries("columns"))
    )

    def parse_placeholder(marker: Column) -> Column:
        name = templates.column_of(marker)
        is_recipient_field = templates.is_recipient_marker(marker)
        return F.struct(
            F.when(is_recipient_field, F.lower(name)).alias("field"),
            F.when(~is_recipient_field, F.try_element_at("slot_of", name)).alias(
                "slot"
            ),
        )

    template = F.col("var_structure")
    return with_lookups.select(
        *VARIABLE_KEY,
        "content_id",
        *LOOKUP_ID_COLUMNS,
        templates.literal_segments(template).alias("texts"),
        F.transform(templates.markers(template), parse_placeholder).alias("blanks"),
    )


def _referenced_fields(parsed_templates: DataFrame, travelers: DataFrame) -> list[str]:
    """Return the recipient columns referenced by any template, so the rest can be pruned."""
    columns = {name.lower(): name for name in travelers.columns}
    fields = parsed_templates.select(F.explode("blanks.field").alias("field"))
    referenced = fields.filter(F.col("field").isin(list(columns))).distinct()
    return sorted(columns[field] for (field,) in referenced.collect())
