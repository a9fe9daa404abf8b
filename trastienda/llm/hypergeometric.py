"""Exact hypergeometric sampling of scalars, vectors and matrices with built-in Spark functions."""

from math import e, lgamma, log, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.expressions import array_sum, let, make_struct

_HALVINGS_PER_STAGE = 4
_NODES_TYPE = (
    "array<struct<parts: array<struct<part: long, size: long>>, counts: array<long>>>"
)
# The worst-case acceptance rate is nearly 1/4, so all attempts fail with probability below 1e-18.
_MAX_ATTEMPTS = 160
# Error of Stirling's log-gamma approximation for small arguments, where its series is inaccurate.
_STIRLING_REMAINDERS = [
    lgamma(x) - (x - 0.5) * log(x) + x - log(2 * pi) / 2 for x in range(1, 41)
]


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn without replacement.

    Uses the ratio-of-uniforms method (Stadlober, 1990), which needs only a few attempts for any
    parameters. It samples the minority class in the smaller of the sample and its complement, then
    derives the result by symmetry.
    """
    minority = F.least(successes, population - successes)
    sample_size = F.least(draws, population - draws)
    mean = sample_size / population * minority
    variance = (
        mean
        * (1 - minority / population)
        * (population - sample_size)
        / (population - 1)
    )
    distribution = make_struct(
        rarer=minority,
        fewer=sample_size,
        others=population - minority - sample_size,
        mode=F.floor((sample_size + 1) / (population + 2) * (minority + 1)),
        centre=mean + 0.5,
        width=2 * sqrt(2 / e) * F.sqrt(variance + 0.5) + (3 - 2 * sqrt(3 / e)),
        seed=seed,
    )

    def rejection_sample(params: Column) -> Column:
        attempts = F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS))
        initial = F.lit(None).cast("long")
        return F.aggregate(
            attempts, initial, lambda acc, n: F.coalesce(acc, _try_sample(params, n))
        )

    count = F.when(
        (minority > 0) & (sample_size > 0), let(distribution, rejection_sample)
    ).otherwise(0)
    sample_successes = F.abs(
        F.when(minority < successes, sample_size).otherwise(0) - count
    )
    return F.abs(F.when(sample_size < draws, successes).otherwise(0) - sample_successes)


def _try_sample(params: Column, attempt: Column) -> Column:
    """Run one sampling attempt and return the candidate, or null if it is rejected."""
    u, v = (
        (
            F.shiftrightunsigned(F.xxhash64(params["seed"], attempt, F.lit(axis)), 12)
            + 0.5
        )
        / 2.0**52
        for axis in (0, 1)
    )

    def accept_or_reject(candidate: Column) -> Column:
        mode = params["mode"].cast("double")
        step = (candidate - params["mode"]).cast("double")
        # A candidate's probability is inversely proportional to the product of four factorials.
        factorials = F.array(
            make_struct(x=mode + 1, step=step),
            make_struct(x=params["rarer"] - mode + 1, step=-step),
            make_struct(x=params["fewer"] - mode + 1, step=-step),
            make_struct(x=params["others"] + mode + 1, step=step),
        )
        log_mode_ratio = F.aggregate(
            factorials,
            F.lit(0.0),
            lambda acc, term: acc + _log_gamma_ratio(term["x"], term["step"]),
        )
        in_support = candidate.between(0, F.least(params["rarer"], params["fewer"]))
        return F.when(in_support, F.when(2 * F.log(u) <= -log_mode_ratio, candidate))

    return let(
        F.floor(params["centre"] + params["width"] * (v - 0.5) / u), accept_or_reject
    )


def _log_gamma_ratio(x: Column, step: Column) -> Column:
    """Compute `lgamma(x + step) - lgamma(x)` without catastrophic cancellation."""

    def stirling_remainder(z: Column) -> Column:
        series = (1 / 12 - (1 / 360 - 1 / 1260 / z / z) / z / z) / z
        return F.when(z > len(_STIRLING_REMAINDERS), series).otherwise(
            remainders[z.cast("int") - 1]
        )

    remainders = F.from_json(F.lit(str(_STIRLING_REMAINDERS)), "array<double>")
    return (
        (x - 0.5) * F.log1p(step / x)
        + step * (F.log(x + step) - 1)
        + stirling_remainder(x + step)
        - stirling_remainder(x)
    )


def multivariate_hypergeometric(
    category_sizes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the count of each category among `draws` items drawn without replacement."""

    def sample_category(state: Column, category_size: Column) -> Column:
        def update_state(count: Column) -> Column:
            # Appending copies the array, so buffer results in a short one first.
            buffer = F.array_append(state["recent"], count)
            is_full = F.size(state["recent"]) > 255
            return make_struct(
                balls=state["balls"] - category_size,
                draws=state["draws"] - count,
                seed=state["seed"],
                drawn=F.when(is_full, F.concat(state["drawn"], buffer)).otherwise(
                    state["drawn"]
                ),
                recent=F.when(is_full, empty).otherwise(buffer),
            )

        category_seed = F.xxhash64(state["seed"], state["balls"])
        return let(
            hypergeometric(
                state["balls"], category_size, state["draws"], category_seed
            ),
            update_state,
        )

    empty = F.array().cast("array<long>")
    initial = make_struct(
        balls=array_sum(category_sizes),
        draws=draws.cast("long"),
        seed=seed,
        drawn=empty,
        recent=empty,
    )
    return F.aggregate(
        category_sizes,
        initial,
        sample_category,
        lambda acc: F.concat(acc["drawn"], acc["recent"]),
    )


def sample_count_matrix(
    block_sizes: DataFrame, lane_sizes: DataFrame, seed: int
) -> DataFrame:
    """Sample the `count` of rows that each `block` sends to each `lane`, omitting zero counts.

    Aggregating such a matrix over groups of blocks and lanes gives another hypergeometric matrix,
    so sampling starts from a single cell and refines one axis at a time. Each group of blocks
    independently splits its count vector among its parts, then each group of lanes does the same.
    Parallelism therefore grows with the amount of work.

    Args:
        block_sizes: The `size` of each `block`, numbered from 0.
        lane_sizes: The `size` of each `lane`, numbered from 0. Both must have the same total size.
    """
    sizes = {"block": corpus.store(block_sizes), "lane": corpus.store(lane_sizes)}
    bits = {
        axis: (sizes[axis].agg(F.max(axis)).first()[0] or 0).bit_length()
        for axis in sizes
    }
    origin = dict.fromkeys(sizes, F.lit(0).cast("long"))
    cells = (
        sizes["block"]
        .agg(F.sum("size").alias("count"))
        .withColumns(origin)
        .filter("count > 0")
    )
    split_expr = F.inline(_split_parts())
    while any(bits.values()):
        axis, other_axis = sorted(bits, key=bits.get, reverse=True)
        halvings = min(bits[axis], _HALVINGS_PER_STAGE)
        bits[axis] -= halvings
        parts = _group_parts(sizes[axis], axis, bits[axis], halvings)
        nodes = _lines(cells, axis, other_axis).join(parts, axis)
        stage_seed = F.lit(f"{seed} {axis} {bits[axis]}")
        nodes = nodes.withColumn("seed", stage_seed).select("others", split_expr)
        refined = nodes.selectExpr(
            "parts[0].part", "inline(arrays_zip(others, counts))"
        )
        cells = corpus.store(
            refined.toDF(axis, other_axis, "count").filter("count > 0")
        )
    return cells.select("block", "lane", "count")


def _lines(cells: DataFrame, axis: str, other_axis: str) -> DataFrame:
    """Collect a sparse vector per `axis` group: `other_axis` ids as `others`, with `counts`."""
    # The data is small but CPU-heavy, so fix the partition count to prevent size-based coalescing.
    repartitioned = cells.repartition(
        corpus.get_shuffle_partitions(cells.sparkSession), axis
    )
    vector = F.sort_array(F.collect_list(F.struct(other_axis, "count")))
    return repartitioned.groupBy(axis).agg(
        vector[other_axis].alias("others"), vector["count"].alias("counts")
    )


def _group_parts(sizes: DataFrame, axis: str, bits: int, halvings: int) -> DataFrame:
    """Collect each group's `parts` and their sizes. Ids in a part differ only in the low `bits`."""
    parts = sizes.groupBy(F.shiftright(axis, bits).alias("part")).agg(
        F.sum("size").alias("size")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts")
    return parts.groupBy(F.shiftright("part", halvings).alias(axis)).agg(sorted_parts)


def _split_parts() -> Column:
    """Bisect a group's `parts` until each node holds one part and its share of the `counts`."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_HALVINGS_PER_STAGE)),
        F.array(F.struct("parts", "counts")).cast(_NODES_TYPE),
        lambda nodes, _: F.flatten(F.transform(nodes, _bisect_node)),
    )


def _bisect_node(node: Column) -> Column:
    """Split a node's `parts` in half, sampling the left half's `counts` from the node's counts."""
    parts, counts = node["parts"], node["counts"]
    mid = (F.size(parts) / 2).cast("int")
    left = F.slice(parts, 1, mid)
    right = F.slice(parts, mid + 1, F.size(parts))

    def build_children(left_counts: Column) -> Column:
        right_counts = F.zip_with(
            counts, left_counts, lambda total, sampled: total - sampled
        )
        return F.array(
            make_struct(parts=left, counts=left_counts),
            make_struct(parts=right, counts=right_counts),
        )

    seed = F.xxhash64("seed", parts)
    children = let(
        multivariate_hypergeometric(counts, array_sum(left["size"]), seed),
        build_children,
    )
    return F.filter(children, lambda child: F.size(child["parts"]) > 0)
