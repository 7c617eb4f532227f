"""Filter and sample links with the columns ``id_a``, ``id_b`` and ``distance``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from samewise.operators.ranking import top_k_per_group
from samewise.operators.similarity import SetMatches
from samewise.operators.similarity.twins import TwinLinks
from samewise.operators.skew import lookup_join
from samewise.storage import checkpoint_sized


def mutual_best(matches: SetMatches) -> DataFrame:
    """Return mutual nearest neighbours: links strictly closer than every other link of either id.

    ``margin`` is the distance gap to the next closest link of either id, or null if there is none.
    """
    matches = matches.stored()

    def get_best_links(side: str) -> DataFrame:
        return (
            matches.nearest(side, 2)
            .selectExpr(
                "*",
                f"lead(distance) OVER (PARTITION BY id_{side} ORDER BY place) AS rival_{side}",
            )
            .where("place = 1")
            .drop("place")
        )

    return (
        get_best_links("a")
        .join(get_best_links("b").drop("distance"), ["id_a", "id_b"])
        .selectExpr(
            "id_a", "id_b", "distance", "least(rival_a, rival_b) - distance AS margin"
        )
        .where("margin IS NULL OR margin > 0")
    )


def sample_matches(
    matches: SetMatches, band_limits: Sequence[float], per_band: int, seed: int = 0
) -> DataFrame:
    """Draw a ``stratified_sample`` of the links in ``matches`` without expanding blocks of duplicates."""
    blocks, positions = TwinLinks.of(matches).numbered()
    blocks = blocks.selectExpr(
        "first_a AS id_a", "first_b AS id_b", "* EXCEPT (first_a, first_b)"
    )
    sampled = stratified_sample(
        blocks, band_limits, per_band, seed, size="n_a * n_b"
    ).drop("id_a", "id_b")
    # Rotate each row of a block by a hashed offset; otherwise evenly spaced cells could all fall in one column.
    column_index = "(cell + pmod(xxhash64(cell DIV n_b), n_b)) % n_b"
    sampled = sampled.selectExpr(
        "*", "start_a + cell DIV n_b AS place_a", f"start_b + {column_index} AS place_b"
    )
    for side in "ab":
        sampled = lookup_join(
            positions[side].frame, checkpoint_sized(sampled), [f"place_{side}"]
        )
    return sampled.select("id_a", "id_b", "distance", "band", "band_size", "weight")


def stratified_sample(
    links: DataFrame,
    band_limits: Sequence[float],
    per_band: int,
    seed: int = 0,
    size: str = "1L",
) -> DataFrame:
    """Sample up to ``per_band`` links from each distance ``band``, adding ``band_size`` and ``weight``.

    Band 1 lies below the first limit, and the weights sum to the number of links. Each link gets a
    hash-derived exponential arrival time and the earliest in each band are kept, so the sample is
    independent of input order. A row may represent ``size`` links, with ``cell`` indexing the sampled
    one. Only a row's earliest arrivals are generated, and they are assigned evenly spaced cells
    starting from a random offset.
    """
    band_expr = " + ".join(
        ["1", *(f"int(distance >= {limit!r}D)" for limit in band_limits)]
    )
    totals = {
        f"band_{n}": f"coalesce(sum(if(band = {n}, {size}, 0)), 0)"
        for n in range(1, len(band_limits) + 2)
    }
    banded = checkpoint_sized(links.selectExpr("*", f"{band_expr} AS band"), **totals)
    band_sizes = ", ".join(f"{banded.measures[name]}L" for name in totals)

    n_draws = f"least({size}, {per_band})"
    row_hash = f"xxhash64({seed}, id_a, id_b)"
    interarrival_time = f"-ln((pmod(xxhash64({row_hash}, draw), {2**52}) + 0.5D) / {2**52}) / ({size} - draw)"
    arrivals = banded.frame.selectExpr(
        "*", f"explode(sequence(0L, {n_draws} - 1)) AS draw"
    ).selectExpr(
        "* EXCEPT (draw)",
        f"sum({interarrival_time}) OVER (PARTITION BY id_a, id_b ORDER BY draw) AS time",
        f"(pmod({row_hash}, {size}) + draw * (({size}) DIV {n_draws})) % ({size}) AS cell",
    )
    return (
        top_k_per_group(arrivals, ["band"], ["time", "id_a", "id_b"], per_band)
        .selectExpr(
            "* EXCEPT (place, time)",
            f"element_at(array({band_sizes}), band) AS band_size",
        )
        .selectExpr("*", f"band_size / least(band_size, {per_band}) AS weight")
    )
