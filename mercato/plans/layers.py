"""Lazy access to every warehouse layer derived from one set of raw tables.

``Layers(raw)`` builds nothing until a DataFrame is asked for, and then only
the plan; Spark runs it when an action needs it.  The same object can be
backed by stored warehouse tables (``Layers.from_store``) so that analyses
read the persisted facts instead of recomputing them from raw files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from mercato.plans import metrics as M
from mercato.plans import warehouse as W
from mercato.sources.raw import RawTables
from mercato.sources.store import TableStore

# Stored name of each warehouse table.
WAREHOUSE_TABLES = (
    "dim_geolocation",
    "dim_products",
    "dim_reviews",
    "dim_customer",
    "dim_sellers",
    "fact_orders",
    "fact_order_items",
)


class Layers:
    """Raw tables, warehouse tables and the order-metrics views, all lazy."""

    def __init__(self, raw: RawTables, stored: dict[str, DataFrame] | None = None):
        self.raw = raw
        self._stored = dict(stored or {})

    @classmethod
    def from_store(cls, raw: RawTables, store: TableStore) -> Layers:
        """Layers whose warehouse tables are the committed stored versions."""
        return cls(raw, {name: store.read(name) for name in WAREHOUSE_TABLES})

    def _pick(self, name: str, build) -> DataFrame:
        return self._stored[name] if name in self._stored else build()

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return self._pick("dim_geolocation", lambda: W.dim_geolocation(self.raw["geolocation"]))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._pick(
            "dim_products", lambda: W.dim_products(self.raw["products"], self.raw["category_translation"])
        )

    @cached_property
    def dim_reviews(self) -> DataFrame:
        return self._pick("dim_reviews", lambda: W.dim_reviews(self.raw["order_reviews"]))

    @cached_property
    def review_scores(self) -> DataFrame:
        """Surviving review versions without comment text (for the view and seller scores)."""
        if "dim_reviews" in self._stored:
            return self._stored["dim_reviews"].select(
                "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"
            )
        return M.surviving_review_scores(self.raw["order_reviews"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._pick("dim_customer", lambda: W.dim_customer(self.raw["customers"]))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self._pick("dim_sellers", lambda: W.dim_sellers(self.raw["sellers"]))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._pick(
            "fact_orders",
            lambda: W.fact_orders(self.raw["order_headers"], self.raw["customers"], self.raw["order_items"]),
        )

    @cached_property
    def fact_orders_measures(self) -> DataFrame:
        """The order fact without buyer place (stored fact when available)."""
        if "fact_orders" in self._stored:
            return self._stored["fact_orders"].drop("customer_city", "customer_state", "customer_zip")
        return W.fact_orders_measures(self.raw["order_headers"], self.raw["order_items"])

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._pick("fact_order_items", lambda: W.fact_order_items(self.raw["order_items"]))

    @cached_property
    def primary_category(self) -> DataFrame:
        return M.primary_category(self.fact_order_items, self.dim_products)

    @cached_property
    def order_metrics(self) -> DataFrame:
        return M.order_metrics(self.fact_orders, self.primary_category, self.review_scores)

    @cached_property
    def order_metrics_one_review(self) -> DataFrame:
        return M.order_metrics_one_review(self.fact_orders, self.primary_category, self.review_scores)

    @cached_property
    def categorised_measures(self) -> tuple[DataFrame, DataFrame | None]:
        """Order measures carrying the primary category, and the categories to join (if any).

        From raw tables, totals and category come from one aggregation over
        the items (one scan and one shuffle of the largest table).  From a
        stored fact, the stored totals are used and the category is looked up.
        """
        if "fact_orders" in self._stored:
            return self.fact_orders_measures, self.primary_category
        summary = M.order_item_summary(self.fact_order_items, self.dim_products)
        return W.order_measures(self.raw["order_headers"], summary), None

    @cached_property
    def order_metrics_categorised(self) -> DataFrame:
        """The view without buyer place, for analyses that group by category."""
        measures, categories = self.categorised_measures
        return M.order_metrics(measures, categories, self.review_scores)

    @cached_property
    def order_metrics_one_review_categorised(self) -> DataFrame:
        measures, categories = self.categorised_measures
        return M.order_metrics_one_review(measures, categories, self.review_scores)

    @cached_property
    def order_metrics_lean(self) -> DataFrame:
        """The view without buyer city and state, for analyses that ignore place."""
        return M.order_metrics(self.fact_orders_measures, self.primary_category, self.review_scores)

    @cached_property
    def order_metrics_one_review_lean(self) -> DataFrame:
        return M.order_metrics_one_review(self.fact_orders_measures, self.primary_category, self.review_scores)
