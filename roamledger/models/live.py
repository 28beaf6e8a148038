"""Models as lazy DataFrames built directly on the raw sources, for use without a warehouse."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roamledger.models import customers, history, orders, staging
from roamledger.sources.raw import Sources


class LiveModels:
    """Expose complete models by name, plus composable steps for building part of the orders mart.

    Spark cannot prune a lookup join whose columns are unused, so reports should apply only the
    steps they need: ``live.priced(live.numbered())`` never reads users or countries.
    """

    def __init__(self, sources: Sources) -> None:
        self.sources = sources

    @classmethod
    def at(
        cls, spark: SparkSession, source_dir: str, without: Sequence[str] = ()
    ) -> "LiveModels":
        """Create models over the raw tables in ``source_dir``, skipping the lookups in ``without``."""
        return cls(Sources(spark, source_dir).without(*without))

    @cached_property
    def stg_orders(self) -> DataFrame:
        """The cleaned order status log."""
        return staging.stage_orders(self.sources["raw_orders"])

    @cached_property
    def stg_users(self) -> DataFrame:
        """The cleaned users."""
        return staging.stage_users(self.sources["raw_users"])

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        """The current exchange rates as decimals."""
        return staging.stage_rates(self.sources["raw_exchange_rates"])

    @cached_property
    def rate_history(self) -> DataFrame:
        """The version history of each exchange rate."""
        return history.rate_history(self.sources["rate_extracts"])

    @cached_property
    def user_history(self) -> DataFrame:
        """The version history of each user."""
        return history.user_history(self.sources["user_extracts"])

    @cached_property
    def orders_latest_status(self) -> DataFrame:
        """The current state of each order."""
        return orders.latest_status(self.sources["raw_orders"])

    @cached_property
    def orders_enriched(self) -> DataFrame:
        """Orders joined to all lookup tables."""
        return self._with_all_lookups(self.orders).selectExpr(*orders.ENRICHED_COLUMNS)

    @cached_property
    def orders_mart(self) -> DataFrame:
        """The published orders table."""
        # Number the orders before joining, to keep the lookup columns out of the window shuffle.
        return orders.orders_mart(
            self._with_all_lookups(self.numbered(*self.orders.columns))
        )

    @cached_property
    def customer_order_totals(self) -> DataFrame:
        """Order totals for each customer with at least one order."""
        return customers.customer_totals(self.priced(self.orders))

    @cached_property
    def customers_mart(self) -> DataFrame:
        """The published customers table."""
        countries = self.sources["country_names"]
        return customers.customers_mart(
            self.customer_order_totals, self.stg_users, countries
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The customers mart without the country name lookup."""
        return customers.build_customer_profiles(
            self.stg_users, self.customer_order_totals
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The orders mart columns that depend only on the status log."""
        return orders.prefix_order_columns(self.orders_latest_status)

    def numbered(self, *columns: str) -> DataFrame:
        """Return order keys, timestamps, status flags, amounts and sequence columns, plus ``columns``.

        These rows are materialized when a customer key is skewed, so all other columns are pruned.
        """
        required_columns = {
            *orders.HISTORY_COLUMNS,
            "order_currency",
            "order_amount_local",
            *columns,
        }
        projected = self.orders.select(
            *(name for name in self.orders.columns if name in required_columns)
        )
        return orders.number_orders(projected, self.outline)

    @cached_property
    def outline(self) -> DataFrame:
        """A narrow projection of the status log, used to detect skewed customer keys cheaply."""
        return self.stg_orders.selectExpr(
            "user_id", "created_at AS order_created_at", "order_id"
        )

    def priced(self, df: DataFrame) -> DataFrame:
        """Add the USD amount."""
        return orders.with_usd_amount(df, self.stg_exchange_rates)

    def with_signup(self, df: DataFrame) -> DataFrame:
        """Add the user's signup attributes."""
        return orders.with_signup(df, self.stg_users, self.outline)

    def with_destination_name(self, df: DataFrame) -> DataFrame:
        """Add the destination country name."""
        countries = self.sources["country_names"]
        return orders.with_country_names(df, countries, ["order_destination_country"])

    def _with_all_lookups(self, df: DataFrame) -> DataFrame:
        countries = self.sources["country_names"]
        return orders.with_country_names(self.priced(self.with_signup(df)), countries)
