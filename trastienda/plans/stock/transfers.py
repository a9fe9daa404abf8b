"""Propose and reconcile stock transfers between branches."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.aggregates import total
from trastienda.functions.rules import first_matching_label
from trastienda.functions.times import epoch_micros
from trastienda.operators.lookups import lookup
from trastienda.plans.stock import transfer_pairing
from trastienda.plans.stock.movements import with_signed_quantity
from trastienda.schemas.codes import SALE, TRANSFER_IN, TRANSFER_OUT
from trastienda.schemas.model import COUNT
from trastienda.schemas.stored import STOCK_MOVEMENTS
from trastienda.sources.tables import Tables

# Pickle the module by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(transfer_pairing)

_MICROS_PER_HOUR = 3600 * 10**6


def find_surpluses_and_shortages(movements: DataFrame, idle_days: int) -> DataFrame:
    """Return the surplus (`is_offer`) or shortage per variant and branch, in whole `units`."""
    last_day = movements.select(F.to_date(F.max("moved_at"))).scalar()
    age, is_sale = F.col("age"), F.col("kind") == SALE
    branch_stock = (
        movements.withColumn("age", F.datediff(last_day, F.to_date("moved_at")))
        .groupBy("variant_id", "branch_id")
        .agg(
            total("signed_quantity").alias("stock"),
            F.sum(F.when(is_sale & (age < idle_days), F.col("quantity"))).alias("sold"),
            F.bool_or(age >= idle_days).alias("is_old"),
        )
    )
    surplus = F.when(F.col("is_old") & F.isnull("sold"), F.floor("stock"))
    is_offer = F.col("stock") > 0
    units = F.when(is_offer, surplus).otherwise(F.ceil("sold")).cast(COUNT)
    imbalances = branch_stock.withColumns(
        {"is_offer": is_offer, "units": units}
    ).filter("units > 0")
    return imbalances.select("variant_id", "branch_id", "is_offer", "units")


def allocate_surplus(imbalances: DataFrame) -> DataFrame:
    """Greedily allocate each variant's surpluses to its shortages, largest first on both sides.

    Each cumulative surplus or shortage total marks the end of a transfer, so the two lists can be
    merged without a join. Window partitions hold at most one row per branch.
    """
    cumulative_window = Window.partitionBy("variant_id", "is_offer").orderBy(
        F.desc("units"), "branch_id"
    )
    reverse_window = Window.partitionBy("variant_id").orderBy(F.desc("end"))

    def find_covering_interval(is_offer: bool) -> Column:
        interval = F.when(
            F.col("is_offer") == is_offer, F.struct("end", "branch_id", "units")
        )
        return F.min(interval).over(reverse_window)

    merged = imbalances.repartition("variant_id").withColumn(
        "end", F.sum("units").over(cumulative_window)
    )
    segments = merged.select(
        "variant_id",
        find_covering_interval(True).alias("offer"),
        find_covering_interval(False).alias("need"),
        (F.col("end") - F.lead("end", default=0).over(reverse_window)).alias(
            "quantity"
        ),
    )
    return segments.filter(
        "quantity > 0 AND offer IS NOT NULL AND need IS NOT NULL"
    ).selectExpr(
        "variant_id",
        "offer.branch_id AS from_branch_id",
        "need.branch_id AS to_branch_id",
        "quantity",
        "offer.units AS offered",
        "need.units AS needed",
    )


def transfer_proposals(
    spark: SparkSession, data_dir: str, idle_days: int = 180
) -> DataFrame:
    """Propose transfers from branches with idle stock to branches where the variant is sold out.

    A branch's stock is surplus if it has carried the variant for `idle_days` without a sale. An
    out-of-stock branch's shortage is the quantity it sold over the same period.
    """
    movements = with_signed_quantity(Tables(spark, data_dir).read(STOCK_MOVEMENTS))
    return allocate_surplus(find_surpluses_and_shortages(movements, idle_days))


def sessionize(events: DataFrame, max_micros: int) -> DataFrame:
    """Add a session number (`spell`) per variant and quantity, splitting on gaps over `max_micros`.

    Events are grouped into time buckets sized so that such a gap can only occur between buckets.
    Window partitions therefore hold one row per bucket regardless of transfer volume.
    """
    keys = ["variant_id", "hundredths", "period"]
    events = events.withColumn(
        "period", F.col("micros") - F.pmod("micros", max_micros + 1)
    )
    first_micros = F.min("micros").alias("first")
    last_micros = F.max("micros").alias("last")
    buckets = events.groupBy(keys).agg(first_micros, last_micros)
    bucket_window = Window.partitionBy("variant_id", "hundredths").orderBy("period")
    gaps = buckets.withColumn(
        "lull", F.col("first") - F.lag("last").over(bucket_window)
    )
    session_id = (
        F.count_if(F.col("lull") > max_micros).over(bucket_window).alias("spell")
    )
    return lookup(events, gaps.select(*keys, session_id), keys, "inner").drop("period")


def find_transfer_pairs(transfers: DataFrame, max_hours: int) -> DataFrame:
    """Return the `movement_id` and `partner_id` of each matched transfer.

    Matching is sequential: each arrival's candidates depend on earlier matches. No match can span
    a gap longer than `max_hours`, so each session of a variant and quantity is streamed in order
    through a single task, which buffers only the in-transit dispatches.
    """
    events = transfers.filter("moved_at IS NOT NULL").select(
        "variant_id",
        (F.col("quantity") * 100).cast("long").alias("hundredths"),
        epoch_micros(F.col("moved_at")).alias("micros"),
        F.col("is_inflow").alias("is_arrival"),
        "movement_id",
        "branch_id",
    )
    max_micros = max_hours * _MICROS_PER_HOUR
    partitioned = sessionize(events, max_micros).repartition(
        "variant_id", "hundredths", "spell"
    )
    sorted_events = partitioned.select(events.columns).sortWithinPartitions(
        events.columns
    )
    pair_batches = partial(transfer_pairing.pair_transfers, max_micros=max_micros)
    return sorted_events.mapInArrow(
        pair_batches, "dispatch_id long, arrival_id long"
    ).selectExpr(
        "stack(2, dispatch_id, arrival_id, arrival_id, dispatch_id) AS (movement_id, partner_id)"
    )


def reconcile_transfers(
    spark: SparkSession, data_dir: str, max_hours: int = 168
) -> DataFrame:
    """Match dispatches to arrivals to identify lost and in-transit goods.

    Each arrival matches the oldest unmatched dispatch of the same variant and quantity that left
    another branch at most `max_hours` earlier. Returns one row per transfer with its `finding`.
    """
    ledger = Tables(spark, data_dir).read(STOCK_MOVEMENTS)
    transfers = with_signed_quantity(ledger).filter(
        F.col("kind").isin(TRANSFER_OUT, TRANSFER_IN)
    )
    latest_micros = ledger.select(epoch_micros(F.max("fecha_hora"))).scalar()
    age_micros = latest_micros - epoch_micros(F.col("moved_at"))
    finding = first_matching_label(
        {
            "paired": F.isnotnull("partner_id"),
            "undated": F.isnull("moved_at"),
            "not_sent": F.col("is_inflow"),
            "in_transit": age_micros <= max_hours * _MICROS_PER_HOUR,
            "lost": F.lit(True),
        }
    )
    return transfers.join(
        find_transfer_pairs(transfers, max_hours), "movement_id", "left"
    ).select(
        "movement_id",
        F.col("kind").alias("movement_type"),
        *("variant_id", "branch_id", "quantity", "partner_id"),
        finding.alias("finding"),
    )
