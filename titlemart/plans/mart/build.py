"""Loaders for the tables of the normalised model.

Keys are unique because each table is aggregated by its key. Child tables are written after their
parents and reference only stored parent rows, which prevents orphans. Name IDs are stable across
loads. Null and range checks run as part of every write, and a table that fails a check is not
published.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from titlemart.functions.base import coalesce_zero
from titlemart.model import Model
from titlemart.model.games import PLATFORM_FLAGS, filter_titled_games
from titlemart.model.names import NAME_KINDS, explode_names_with_spelling, with_name_ids
from titlemart.model.viewing import build_viewing_facts
from titlemart.operators.joins import lookup_join, semi_join_parent
from titlemart.operators.merge import filter_new_rows
from titlemart.operators.sets import labelled_union, create_literal_df
from titlemart.plans.mart import schema
from titlemart.session import run_concurrently
from titlemart.storage.audit import publish_catalog
from titlemart.storage.scratch import materialize, materialized
from titlemart.storage.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)


class Mart:
    """The model tables of one warehouse. Each ``load`` method overwrites tables and returns rows.

    A child table loaded on its own is restricted to the stored games. The game table is loaded
    first if it does not exist.
    """

    def __init__(self, model: Model, warehouse: Warehouse):
        self.model = model
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._staged_games: DataFrame | None = None

    def load_all(self) -> None:
        """Load all 18 tables, parent tables before the child tables that reference them."""
        catalog_job = partial(publish_catalog, self.warehouse, schema.MODEL_TABLES)
        parent_jobs = [
            self._stage_and_load_games,
            self.load_totals,
            self.load_platforms,
            catalog_job,
        ]
        run_concurrently(self.spark, parent_jobs)
        child_jobs = [
            self.load_facts,
            self.load_links,
            self.load_reviews,
            self.load_game_platforms,
        ]
        run_concurrently(self.spark, child_jobs)

    def load_games(self) -> DataFrame:
        """Load the game table."""
        games = self.model.games if self._staged_games is None else self._staged_games
        return self._store(
            schema.GAME, games.withColumnRenamed("title_key", "name_normalized")
        )

    def load_totals(self) -> DataFrame:
        """Load the site-wide monthly totals."""
        return self._store(schema.VIEWING_TOTAL, self.model.totals)

    def load_platforms(self) -> DataFrame:
        """Load the platform table with the three operating systems."""
        platforms = create_literal_df(
            self.spark, zip(PLATFORM_FLAGS), schema.PLATFORM.schema
        )
        return self._store(schema.PLATFORM, platforms.coalesce(1))

    def load_game_platforms(self) -> DataFrame:
        """Load the link table between games and operating systems."""
        links = self._games().selectExpr(
            "app_id", "explode(platforms) as platform_name"
        )
        return self._store(schema.GAME_PLATFORM, links)

    def load_links(self, kinds: Collection[str] = NAME_KINDS) -> dict[str, DataFrame]:
        """Load the name dimension and link table for each kind, and return the links by kind."""

        def load_kind(game_names: DataFrame, kind: str) -> DataFrame:
            kind_df = game_names.where(col("kind") == kind)
            names = kind_df.groupBy("kind", "name_key").agg(F.min("name").alias("name"))
            dimension = self._store(
                schema.NAME_TABLES[kind], self._identified(names, kind)
            )
            return self._store(
                schema.LINK_TABLES[kind], lookup_join(kind_df, dimension, "name_key")
            )

        with materialized(
            explode_names_with_spelling(self._games(), kinds), "mentions", "kind"
        ) as game_names:
            link_tables = run_concurrently(
                self.spark, [partial(load_kind, game_names, kind) for kind in kinds]
            )
        return dict(zip(kinds, link_tables, strict=True))

    def load_names(self, names: DataFrame) -> DataFrame:
        """Load only the six name dimensions, retaining names that existing links reference."""

        def load_kind(kind: str) -> None:
            spec = schema.NAME_TABLES[kind]
            links = self.warehouse[schema.LINK_TABLES[kind]].read()
            incoming = self._identified(names.where(col("kind") == kind), kind)
            referenced = semi_join_parent(self.warehouse[spec].read(), links, spec.key)
            self._store(
                spec,
                incoming.unionByName(filter_new_rows(referenced, incoming, spec.key)),
            )

        run_concurrently(self.spark, [partial(load_kind, kind) for kind in NAME_KINDS])
        return self.stored_names()

    def load_facts(self) -> DataFrame:
        """Load the fact table. The monthly totals must already be loaded."""
        return self._store(
            schema.VIEWING_MONTH, self.facts_of(self.model.chart_entries)
        )

    def load_reviews(self) -> DataFrame:
        """Load the review entries, joined to games on title key."""
        reviews = lookup_join(
            filter_titled_games(self._titles()), self.model.review_entries, "title_key"
        )
        return self._store(schema.REVIEW_ENTRY, reviews)

    def facts_of(self, entries: DataFrame) -> DataFrame:
        """Build fact rows by joining chart entries to the stored games and totals."""
        return build_viewing_facts(
            self._titles(), entries, self.warehouse[schema.VIEWING_TOTAL].read()
        )

    def stored_games(self) -> DataFrame:
        """Read the game table, loading it first if it does not exist."""
        table = self.warehouse[schema.GAME]
        return table.read() if table.exists() else self.load_games()

    def stored_names(self, kinds: Iterable[str] = NAME_KINDS) -> DataFrame:
        """Union the stored name dimensions as ``kind``, ``name_id``, ``name``, ``name_key``."""
        columns = ("name_id", "name", "name_key")
        tables = {
            kind: self.warehouse[schema.NAME_TABLES[kind]].read() for kind in kinds
        }
        return labelled_union(
            "kind", {kind: df.toDF(*columns) for kind, df in tables.items()}
        )

    def _store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        stored_df = self.warehouse[spec].replace(df)
        log.info("Replaced %s", spec.name)
        return stored_df

    def _stage_and_load_games(self) -> None:
        """Deduplicate the catalogue once and load it, staging lists and flags for child tables."""
        self._staged_games = materialize(self.model.games, "games")
        self.load_games()

    def _games(self) -> DataFrame:
        """Return the input games that exist in the game table, with their list and flag columns."""
        if not self.warehouse[schema.GAME].exists():
            self._stage_and_load_games()
        if self._staged_games is not None:
            return self._staged_games
        return self.model.games.join(self.stored_games().select("app_id"), "app_id")

    def _titles(self) -> DataFrame:
        return self.stored_games().selectExpr("app_id", "name_normalized as title_key")

    def _identified(self, names: DataFrame, kind: str) -> DataFrame:
        """Assign surrogate keys to names, reusing stored IDs and adding new ones above the max."""
        table = self.warehouse[schema.NAME_TABLES[kind]]
        columns = ("name_id", "name", "name_key")
        if table.exists():
            existing_ids = table.read().toDF(*columns).drop("name")
            max_id = existing_ids.select(coalesce_zero(F.max("name_id"))).scalar()
            new_names = with_name_ids(
                filter_new_rows(names, existing_ids, ["name_key"])
            )
            new_names = new_names.withColumn("name_id", col("name_id") + max_id)
            names_with_ids = names.join(existing_ids, "name_key").unionByName(new_names)
        else:
            names_with_ids = with_name_ids(names)
        return names_with_ids.select(*columns).toDF(*table.spec.schema.names)


class AppendOnlyMart(Mart):
    """A mart whose loads only insert rows with new keys and never update existing rows."""

    def _store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        table = self.warehouse[spec]
        table.append(filter_new_rows(df, table.read(), spec.key))
        log.info("Extended %s", spec.name)
        return table.read()
