"""Canonical views that map each base's table layout to a common schema."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    ifnull,
    isnotnull,
    lit,
    transform,
    zip_with,
)

from muster.functions import json_text as json
from muster.functions.identity import PERSON_KEY
from muster.operators.joins import lookup_join, union_by_name
from muster.operators.sharing import fence
from muster.operators.sieve import bloom_might_contain
from muster.operators.small import create_local_df
from muster.operators.snapshots import deduplicate_by_key
from muster.parallel import map_concurrently
from muster.plans.bases import entities
from muster.plans.bases.catalog import (
    Bases,
    PlannedTable,
    field_values,
    parse_name_overrides,
)
from muster.plans.bases.entities import Entity, Link, Source
from muster.plans.portal.accounts import people

log = logging.getLogger(__name__)

RECORD_COLUMNS = [
    "state",
    "base_key",
    "base_id",
    "record_id",
    "created_at",
    "synced_at",
]


def get_source_tables(bases: Bases, entity: Entity) -> list[PlannedTable]:
    """Return the captured tables that contain this entity's records."""
    return [
        t
        for t in bases.tables
        if t.base_type == entity.base_type and t.table_key in entity.table_keys
    ]


def canonical_view(bases: Bases, entity: Entity) -> DataFrame:
    """Return an entity's current records in its canonical schema, which is complete even with no source tables."""
    view = _read_entity(bases, entity).drop(*(link.name for link in entity.links))
    return entity.finish(view) if entity.finish else view


def select_entity_attributes(
    bases: Bases, entity: Entity, names: Collection[str], links: Sequence[Link] = ()
) -> DataFrame:
    """Return the named attributes and linked record IDs of an entity without reading its other attributes."""
    return _read_entity(
        bases, replace(entity.only(*names), links=links or entity.links)
    )


def read_entities(bases: Bases, *parts: Entity) -> list[DataFrame]:
    """Read several entities so that a plan combining them scans and shuffles the captured data only once."""
    routes = [_build_routes(bases, entity) for entity in parts]
    shared_df = fence(
        _extract_field_values(
            bases,
            [
                route
                for by_part in routes
                for group in by_part.values()
                for route in group
            ],
        )
    )
    return [
        _build_entity_records(
            entity, {part: shared_df.where(col("part") == part) for part in by_part}
        )
        for entity, by_part in zip(parts, routes)
    ]


def volunteers_with_portal_flag(bases: Bases, latest_users: DataFrame) -> DataFrame:
    """Return the bases' volunteer records, with ``in_portal`` flagging those with a current account in their state."""
    volunteers = canonical_view(bases, entities.SHIFTED_VOLUNTEERS)
    portal_users = people(latest_users).withColumn("in_portal", lit(True))
    return (
        lookup_join(volunteers, portal_users, PERSON_KEY)
        .select(*volunteers.columns, "in_portal")
        .fillna(False, "in_portal")
    )


def compute_fill_rates(bases: Bases) -> DataFrame:
    """Compute each attribute's non-null rate per source base. A renamed source field shows up as a rate of zero."""

    def count_non_nulls(entity: Entity) -> DataFrame:
        view = canonical_view(bases, entity)
        names = view.columns[len(RECORD_COLUMNS) :]
        source_base_keys = [
            (table.base_key,) for table in get_source_tables(bases, entity)
        ]
        return (
            union_by_name(
                view,
                create_local_df(view.sparkSession, source_base_keys, "base_key string"),
            )
            .groupBy(lit(entity.name).alias("view_name"), "base_key")
            .agg(
                count("record_id").alias("row_count"),
                *(expr(f"count({name}) AS {name}") for name in names),
            )
            .unpivot(
                ["view_name", "base_key", "row_count"], names, "column_name", "non_null"
            )
        )

    return union_by_name(
        *map_concurrently(
            bases.records.sparkSession, count_non_nulls, entities.ENTITIES
        )
    ).selectExpr(
        "view_name",
        "base_key",
        "column_name",
        "row_count",
        "non_null",
        "try_divide(non_null, row_count) AS fill_rate",
    )


def compute_place_coverage(bases: Bases) -> DataFrame:
    """Per polling place, the checklists and incident reports that link to it."""
    checklists = select_entity_attributes(
        bases, entities.CHECKLIST_SUBMISSIONS, [], [entities.VISITED_PLACE_LINK]
    )
    incidents = select_entity_attributes(
        bases,
        entities.INCIDENT_REPORTS,
        ["requires_escalation", "escalation_resolved"],
        [entities.REPORTED_PLACE_LINK],
    )
    activity = (
        union_by_name(
            checklists.withColumn("is_incident", lit(False)),
            incidents.withColumn("is_incident", lit(True)),
        )
        .groupBy("base_id", col("place_id").alias("record_id"))
        .agg(
            count_if(expr("NOT is_incident")).alias("checklists"),
            count_if("is_incident").alias("incidents"),
            count_if(
                expr("requires_escalation AND escalation_resolved IS NOT TRUE")
            ).alias("open_escalations"),
            F.max("created_at").alias("last_activity_at"),
        )
    )
    return (
        select_entity_attributes(bases, entities.POLLING_PLACES, ["name", "county"])
        .join(activity, ["base_id", "record_id"], "left")
        .select(
            "state", "base_key", "record_id", "name", "county", *activity.columns[2:]
        )
        .fillna(0)
    )


def _sources(entity: Entity, table: PlannedTable) -> dict[str, Source]:
    sources = {
        attribute.name: attribute.source(table.fields)
        for attribute in entity.attributes
    }
    for name, column in parse_name_overrides(
        table.canonical_overrides, entity.name
    ).items():
        if name in sources:
            if column is not None and column not in table.fields:
                log.warning(
                    "%s: override of %s.%s names missing column %r",
                    table.base_key,
                    entity.name,
                    name,
                    column,
                )
            sources[name] = Source(column)
    return sources


def _build_routes(bases: Bases, entity: Entity) -> dict[str, list[tuple]]:
    """Return the tables and fields to read, keyed by *part*: the entity itself or a link that supplies attributes."""
    table_sources = [
        (table, _sources(entity, table)) for table in get_source_tables(bases, entity)
    ]
    routes = {entity.name: []}

    def add_route(
        part: str,
        owner: PlannedTable,
        table: PlannedTable,
        columns: list,
        constants: list | None,
    ) -> None:
        fields = [table.fields.get(name) for name in columns]
        route = (
            table,
            part,
            owner.table_name,
            owner.state,
            owner.base_key,
            fields,
            constants,
        )
        routes.setdefault(part, []).append(route)

    tables_by_key = {(table.base_id, table.table_key): table for table in bases.tables}
    for table, sources in table_sources:
        columns = [
            None if source.link else source.column for source in sources.values()
        ]
        columns += [
            entities.column(*link.columns)(table.fields).column for link in entity.links
        ]
        add_route(
            entity.name,
            table,
            table,
            columns,
            [source.constant for source in sources.values()],
        )
        for link in entity.links:
            columns = [
                source.column if source.link == link else None
                for source in sources.values()
            ]
            if any(columns) and (
                target := tables_by_key.get((table.base_id, link.table_key))
            ):
                add_route(_linked_part_name(entity, link), table, target, columns, None)
    return routes


def _linked_part_name(entity: Entity, link: Link) -> str:
    return f"{entity.name}.{link.name}"


def _extract_field_values(
    bases: Bases, routes: Iterable[tuple], condition: Column | str = "true"
) -> DataFrame:
    """Extract field ``values`` from current records matching ``condition``, per route from :func:`_build_routes`."""
    schema = """part string, owner string, state string, base_key string, field_names array<string>,
        constants array<string>"""
    records = (
        bases.routed(routes, schema)
        .where(condition)
        .withColumn("values", field_values("field_names"))
    )
    projected_df = records.drop("fields", "field_names", "table_name", "as_of_date")
    return deduplicate_by_key(projected_df, ["record_id", "base_id", "part", "owner"])


def _read_entity(bases: Bases, entity: Entity) -> DataFrame:
    """Read the entity's records, using a Bloom filter to avoid parsing unreferenced records in linked tables."""
    routes = _build_routes(bases, entity)
    entity_df = _extract_field_values(bases, routes.pop(entity.name))
    if not routes:
        return _build_entity_records(entity, {entity.name: entity_df})
    entity_df = fence(entity_df)
    linked_ids = explode(array(*(_linked_id(entity, link) for link in entity.links)))
    is_linked = bloom_might_contain(
        ["base_id", "record_id"], entity_df.select("base_id", linked_ids)
    )
    targets = fence(_extract_field_values(bases, chain(*routes.values()), is_linked))
    return _build_entity_records(
        entity,
        {entity.name: entity_df}
        | {part: targets.where(col("part") == part) for part in routes},
    )


def _linked_id(entity: Entity, link: Link) -> Column:
    """Extract a link's first record ID from the ``values`` column of the entity's own records."""
    value = col("values")[len(entity.attributes) + list(entity.links).index(link)]
    return json.string(get(json.items(value), 0)).alias(link.name)


def _build_entity_records(entity: Entity, values: Mapping[str, DataFrame]) -> DataFrame:
    """Build the entity's records from the :func:`_extract_field_values` output for each of its parts."""
    names = [attribute.name for attribute in entity.attributes]
    records = (
        values[entity.name]
        .withColumn(
            "texts", zip_with("constants", transform("values", json.text), ifnull)
        )
        .withColumns({link.name: _linked_id(entity, link) for link in entity.links})
        .selectExpr("*", "created_time AS created_at", *_alias_text_columns(names))
    )
    for link in entity.links:
        if (part := _linked_part_name(entity, link)) in values:
            records = _fill_from_link(records, names, link, values[part])
    parsed_columns = {a.name: a.read(col(a.name)) for a in entity.attributes if a.read}
    return records.withColumns(parsed_columns).select(
        *RECORD_COLUMNS, *names, *(link.name for link in entity.links)
    )


def _fill_from_link(
    records: DataFrame, names: Sequence[str], link: Link, targets: DataFrame
) -> DataFrame:
    """Fill null attributes in ``records`` from the linked record.

    Unlinked records use their own ID in the join key and match no target. This avoids skew from null keys.
    """
    join_key = ["base_id", "owner", "target", "is_linked"]
    keyed_df = records.withColumns(
        {"target": coalesce(link.name, "record_id"), "is_linked": isnotnull(link.name)}
    )
    lookup_df = targets.withColumns(
        {
            "target": col("record_id"),
            "is_linked": lit(True),
            "linked": transform("values", json.text),
        }
    )
    filled_columns = {
        name: coalesce(name, col("linked")[index]) for index, name in enumerate(names)
    }
    return (
        lookup_join(keyed_df, lookup_df.select(*join_key, "linked"), join_key)
        .withColumns(filled_columns)
        .drop("linked")
    )


def _alias_text_columns(names: Iterable[str]) -> list[str]:
    return [f"texts[{index}] AS {name}" for index, name in enumerate(names)]
