"""Dashboard tables maintained incrementally from the deal change feed."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.domain import QUEUE_LENGTH
from dealflow.functions.deals import weighted_arr
from dealflow.operators.joins import prune_for_join
from dealflow.operators.latest import latest_per_key
from dealflow.operators.star import deals_with_accounts
from dealflow.reports.expansion import expansion_candidates, top_candidates
from dealflow.sources.change_feed import VERSION_ORDER, latest_versions
from dealflow.sources.incremental import SEED_BATCH, BatchTable, UpsertTable
from dealflow.sources.tables import read_tables
from dealflow.streaming.polling import UNTIL_CAUGHT_UP, PollingConfig
from dealflow.streaming.replay import replay_in_batches


class LiveView(ABC):
    """A small materialized view over the latest version of each deal, republished after every batch.

    The view's state holds the required columns and the version of each deal. A batch upserts only
    versions newer than the stored ones, so stale and duplicate updates have no effect.
    """

    # Schemas of the per-deal state (excluding the id and version columns) and of the published table.
    deal_schema: str
    published_schema: str

    def __init__(self, spark: SparkSession, target: str) -> None:
        schema = f"deal_id bigint, updated_at timestamp, update_id bigint, {self.deal_schema}"
        self.deals = UpsertTable(spark, f"{target}/deals", schema, ["deal_id"])
        self.published = BatchTable(spark, f"{target}/published", self.published_schema)

    def read(self) -> DataFrame:
        """Read the most recently published table."""
        return self.published.read_batch(self.published.last_batch())

    def start_from(self, deals: Callable[[], DataFrame]) -> None:
        """Seed the view with the warehouse deals, unless already seeded. Any update supersedes a seed row."""
        null_columns = {name: F.lit(None) for name in (*VERSION_ORDER, "replaced")}
        self.deals.seed(lambda: deals().withColumns(null_columns))
        self._publish_pending()

    def apply(self, versions: DataFrame, among: DataFrame) -> None:
        """Apply at most one version per deal. ``among`` has the same deal ids but is cheaper to compute.

        Each version is joined to the previous stored row, which ``deal_schema`` can keep as the ``replaced`` struct.
        """
        self._publish_pending()
        stored = self.deals.read_for(among).drop("replaced")
        joined = versions.join(
            stored.select("deal_id", F.struct("*").alias("replaced")), "deal_id", "left"
        )
        # New deals and seed rows have a null stored version. Nulls sort first, so any incoming version is newer.
        stored_version = F.struct(*(f"replaced.{name}" for name in VERSION_ORDER))
        self.deals.upsert(joined.where(F.struct(*VERSION_ORDER) > stored_version))
        self._publish_pending()

    def _publish_pending(self) -> None:
        batch_id = self.deals.changes.last_batch()
        self.published.write_once(batch_id, lambda: self._figures(batch_id))

    @abstractmethod
    def _figures(self, batch_id: int) -> DataFrame:
        """Compute the table to publish for ``batch_id``, the latest stored batch."""


class LiveFunnel(LiveView):
    """Deal count, ARR and weighted ARR by tier and stage. Each batch applies only its delta to the totals."""

    _DEAL_COLUMNS = "contract_tier string, deal_stage string, arr_value decimal(12,2), win_probability decimal(4,3)"
    deal_schema = f"{_DEAL_COLUMNS}, replaced struct<{_DEAL_COLUMNS}>"
    published_schema = (
        "contract_tier string, deal_stage string, "
        "deal_count bigint, total_arr decimal(38,2), weighted_arr decimal(38,5)"
    )

    def _figures(self, batch_id: int) -> DataFrame:
        keys = ("contract_tier", "deal_stage")
        metrics = ("deal_count", "total_arr", "weighted_arr")

        def to_deltas(deals: DataFrame, sign: int) -> DataFrame:
            amounts = (F.lit(1), F.col("arr_value"), weighted_arr())
            return deals.select(*keys, *(amount * sign for amount in amounts)).toDF(
                *keys, *metrics
            )

        if batch_id == SEED_BATCH:
            contributions = to_deltas(self.deals.read(), 1)
        else:
            changed = self.deals.changes.read_batch(batch_id)
            replaced = changed.where(F.col("replaced").isNotNull()).select("replaced.*")
            contributions = (
                self.published.read_batch(batch_id - 1)
                .union(to_deltas(changed, 1))
                .union(to_deltas(replaced, -1))
            )
        totals = contributions.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        return totals.where(F.col("deal_count") > 0)


class LiveQueue(LiveView):
    """The top-N upsell queue. All candidates are stored so that a deal that drops out can be replaced.

    Each batch is merged into the previous queue. All candidates are reranked only if it isn't full or a queued deal loses value.
    """

    deal_schema = "company_name string, weighted_value decimal(20,6)"
    published_schema = f"expansion_rank bigint, deal_id bigint, {deal_schema}"

    def __init__(
        self, spark: SparkSession, target: str, length: int = QUEUE_LENGTH
    ) -> None:
        super().__init__(spark, target)
        self.length = length

    def _figures(self, batch_id: int) -> DataFrame:
        return top_candidates(
            self._contenders(batch_id).where(F.col("weighted_value").isNotNull()),
            self.length,
        )

    def _contenders(self, batch_id: int) -> DataFrame:
        if batch_id == SEED_BATCH:
            return self.deals.read()
        previous_queue = self.published.read_batch(batch_id - 1).drop("expansion_rank")
        changed = self.deals.changes.read_batch(batch_id).select(
            *previous_queue.columns
        )
        joined = changed.join(
            previous_queue.select("deal_id", F.col("weighted_value").alias("before")),
            "deal_id",
        )
        decreased = joined.where(
            F.col("weighted_value").isNull()
            | (F.col("weighted_value") < F.col("before"))
        )
        if not decreased.isEmpty() or previous_queue.count() < self.length:
            return self.deals.read()
        return latest_per_key(
            previous_queue.withColumn("is_new", F.lit(False)).union(
                changed.withColumn("is_new", F.lit(True))
            ),
            ["deal_id"],
            ["is_new"],
        )


def stream_stage_funnel(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    deals: DataFrame,
    polling: PollingConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Seed the :class:`LiveFunnel` in ``target`` with ``deals`` and update it from the change feed."""
    funnel = LiveFunnel(spark, target)
    funnel.start_from(lambda: deals)

    def process_batch(updates: DataFrame) -> None:
        funnel.apply(
            latest_versions(
                updates, "contract_tier", "deal_stage", "arr_value", "win_probability"
            ),
            updates,
        )

    return polling.for_each_batch(
        polling.read(spark, "deal_updates", source), process_batch, checkpoint
    )


def stream_expansion_queue(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    accounts: Callable[[], DataFrame],
    deals: DataFrame,
    length: int = QUEUE_LENGTH,
    polling: PollingConfig = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Seed the :class:`LiveQueue` in ``target`` with ``deals`` and update it from the change feed.

    ``accounts`` is called for every batch to pick up newly added accounts.
    """
    queue = LiveQueue(spark, target, length)
    queue.start_from(
        lambda: deals_with_accounts(
            accounts(), expansion_candidates(deals), "company_name"
        )
    )

    def process_batch(updates: DataFrame) -> None:
        latest = latest_versions(updates)
        pruned_accounts = prune_for_join(
            accounts(), updates.select(F.col("account_id").alias("lead_id")), "lead_id"
        )
        candidates = deals_with_accounts(
            pruned_accounts, expansion_candidates(latest), "company_name"
        )
        # Store non-candidates too, with a null value, so that they supersede their earlier versions.
        enriched = latest.join(
            candidates.select("deal_id", "company_name", "weighted_value"),
            "deal_id",
            "left",
        )
        queue.apply(enriched, among=updates)

    return polling.for_each_batch(
        polling.read(spark, "deal_updates", source), process_batch, checkpoint
    )


def query_stream_stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full change feed and return the funnel with weighted ARR."""
    deals, updates = read_tables(spark, folder, "deals", "deal_updates")
    return LiveFunnel(
        spark, replay_in_batches(stream_stage_funnel, [updates], deals=deals)
    ).read()


def query_stream_expansion_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full change feed and return the top-25 upsell queue."""
    accounts, deals, updates = read_tables(
        spark, folder, "accounts", "deals", "deal_updates"
    )
    return LiveQueue(
        spark,
        replay_in_batches(
            stream_expansion_queue, [updates], accounts=lambda: accounts, deals=deals
        ),
    ).read()
