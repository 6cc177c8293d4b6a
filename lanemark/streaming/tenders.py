"""Streaming views of tendering: each order's tendering type, and unanswered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.jobs.merges import StaticLookup, RecomputingMerge
from lanemark.plans.model import FreightModel
from lanemark.plans.tendering_type import (
    LOG_LINE_COLUMNS,
    build_class_flags,
    get_latest_line,
)
from lanemark.tendering.efficiency import (
    REQUEST_COLUMNS,
    RESPONSE_COLUMNS,
    unanswered_requests,
)


class TenderingTypeMerge(RecomputingMerge):
    """Maintains each order's latest tendering line from change log batches. Each batch is reduced to one line per order."""

    name = "latest_tendering_type"
    delivered = ("transport_order_change_log",)
    fixed = ("transport_orders",)
    prepared = {
        "orders": StaticLookup(
            "order_node_key",
            lambda model: model.orders.select("order_node_key", "order_id"),
        )
    }
    key = ("order_id",)

    def history_rows(self, batch_model: FreightModel) -> DataFrame:
        orders = self.lookup("orders").blocks_of(
            batch_model.sources["transport_order_change_log"], "parent_key"
        )
        return batch_model.using(orders=orders).tendering_types.select(
            "order_id", *LOG_LINE_COLUMNS
        )

    def derive(self, history: DataFrame) -> DataFrame:
        return get_latest_line(history, "order_id").withColumns(build_class_flags())


class UnansweredRequestMerge(RecomputingMerge):
    """Maintains the requests with no response by the deadline. Requests and responses may arrive in any order."""

    name = "unanswered_requests"
    delivered = ("tendering_requests", "tendering_responses")
    key = ("request_key",)

    def history_rows(self, batch_model: FreightModel) -> DataFrame:
        requests = (
            batch_model.sources["tendering_requests"]
            .select(*REQUEST_COLUMNS)
            .dropna(subset="sent_at")
        )
        responses = (
            batch_model.sources["tendering_responses"]
            .select(*RESPONSE_COLUMNS)
            .dropna()
        )
        return requests.unionByName(responses, allowMissingColumns=True).distinct()

    def derive(self, history: DataFrame) -> DataFrame:
        responses = history.filter(F.isnotnull("responded_at"))
        return unanswered_requests(
            history, responses, self.model.params.answer_deadline_seconds
        )
