"""Model definitions and their dependency graph."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from roamledger.functions.times import TimeWindow
from roamledger.models import customers, orders, staging
from roamledger.plans.catalog import RELATIONS
from roamledger.plans.warehouse import Warehouse
from roamledger.sources.raw import Sources


@dataclass(frozen=True)
class Model:
    """A model's transformation and its upstream dependencies.

    Attributes:
        inputs: The models or sources passed to ``derive``, in argument order.
        relies_on: Other models whose logic this one reuses, so it must wait for their tests.
    """

    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    relies_on: tuple[str, ...] = ()


# In dependency order.
MODELS = {
    "stg_orders": Model(staging.stage_orders, ("raw_orders",)),
    "stg_users": Model(staging.stage_users, ("raw_users",)),
    "stg_exchange_rates": Model(staging.stage_rates, ("raw_exchange_rates",)),
    "orders_latest_status": Model(
        orders.latest_status, ("raw_orders",), ("stg_orders",)
    ),
    "orders_enriched": Model(
        orders.enrich_orders,
        ("orders_latest_status", "stg_users", "stg_exchange_rates", "country_names"),
    ),
    "orders_numbered": Model(orders.numbered_for_mart, ("orders_enriched",)),
    "customer_order_totals": Model(customers.customer_totals, ("orders_enriched",)),
    "orders_mart": Model(orders.orders_mart, ("orders_numbered",)),
    "customers_mart": Model(
        customers.customers_mart,
        ("customer_order_totals", "stg_users", "country_names"),
    ),
}

STORED_MODELS = tuple(name for name in MODELS if RELATIONS[name].layout)


def resolve_upstream_tables(*names: str) -> list[str]:
    """Return the stored models among ``names`` and their upstream models, in dependency order."""
    required = set(names)
    for name in reversed(MODELS):
        if name in required:
            required.update(MODELS[name].inputs)
    return sort_in_build_order(required & set(STORED_MODELS))


def sort_in_build_order(names: Iterable[str]) -> list[str]:
    """Sort stored models topologically, so that each comes after its inputs."""
    names = set(names)
    if unknown := names - set(STORED_MODELS):
        raise ValueError(f"not a stored model: {', '.join(sorted(unknown))}")
    return [name for name in STORED_MODELS if name in names]


PricingMode = Literal["current", "order-time"]


@dataclass(frozen=True)
class Project:
    """Resolves the name of a source, view or stored model to a DataFrame of its current contents.

    ``country_names`` is read from the sources until it has been loaded into the warehouse.

    Attributes:
        pricing: Whether orders are priced at the current rates or from the stored rate history.
        screened: Whether to read the stored ``accepted_orders`` instead of the raw status log.
    """

    sources: Sources
    warehouse: Warehouse
    pricing: PricingMode = "current"
    screened: bool = False
    _staged: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the sources."""
        return self.sources.spark

    @property
    def rates(self) -> DataFrame:
        """The exchange rates used to price orders: either current rates or the rate history."""
        if self.pricing == "order-time":
            return self.warehouse.read("rates_snapshot")
        return self["stg_exchange_rates"]

    def __getitem__(self, name: str) -> DataFrame:
        if table_name := self._table_of(name):
            return self.warehouse.read(table_name)
        if name not in MODELS:
            return self.sources[name]
        if name not in ("stg_users", "stg_exchange_rates"):
            return self.derive(name)
        if name not in self._staged:
            self._staged[name] = self.derive(name)
        return self._staged[name]

    def in_window(self, name: str, column: str, window: TimeWindow) -> DataFrame:
        """Return the rows with ``column`` in the time window, pruning partitions where possible."""
        if name == "orders_mart":
            return orders.orders_mart(self.in_window("orders_numbered", column, window))
        if table_name := self._table_of(name):
            partitioning = RELATIONS[table_name].layout.partitioning
            if partitioning and partitioning.column == column:
                return self.warehouse.read(table_name, window)
        elif name not in MODELS:
            return self.sources.in_window(name, column, window)
        return self[name].filter(window.holds(column))

    def derive(self, name: str, **inputs: DataFrame) -> DataFrame:
        """Compute a model from its inputs, any of which ``inputs`` may override with a subset."""
        model = MODELS[name]
        if name == "orders_enriched":
            inputs.setdefault("stg_exchange_rates", self.rates)
        return model.derive(
            *(inputs[dep] if dep in inputs else self[dep] for dep in model.inputs)
        )

    def using(self, **overrides: DataFrame) -> "Project":
        """Return a copy of the project with the same warehouse and the given sources overridden."""
        return replace(self, sources=self.sources.using(**overrides))

    def _table_of(self, name: str) -> str | None:
        if name == "raw_orders" and self.screened:
            return "accepted_orders"
        is_loaded = name == "country_names" and self.warehouse.table(name).exists()
        return name if is_loaded or name in STORED_MODELS else None
