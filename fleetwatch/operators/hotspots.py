"""Areas where parking violations pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.fleet import select_violations
from fleetwatch.operators.graph import components
from fleetwatch.session import stored

CELLS_PER_DEGREE = 100
FEWEST_VIOLATIONS = 3

#: Half of a cell's neighbours; the others have it as theirs.
_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def violation_hotspots(records: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE, fewest: int = FEWEST_VIOLATIONS) -> DataFrame:
    """Busy cells that are linked by shared sides or corners, over any distance, as one row per hotspot.

    A cell is busy from ``fewest`` violations on.  Positions off the globe are
    left out, and cells don't meet across the 180th meridian.  The hotspot is
    named by its southernmost cell, the westernmost of these, and
    ``top_violation_code`` is its most frequent code, the lowest on a tie.

    Records are counted per cell and code first, so all later steps work on cells.
    """
    latitude, longitude = F.col("drone_latitude"), F.col("drone_longitude")
    inside = select_violations(records).where(latitude.between(-90, 90) & longitude.between(-180, 180))
    per_code = stored(inside.groupBy(
        F.floor(latitude * F.lit(float(cells_per_degree))).alias("cell_latitude"),
        F.floor(longitude * F.lit(float(cells_per_degree))).alias("cell_longitude"), "violation_code").agg(
        F.count(F.lit(1)).alias("n")), "violation-cells")

    # Numbers rise from south to north and then from west to east; a row is wide enough that its ends don't meet the next one's.
    width = 360 * cells_per_degree + 3

    def number(latitude, longitude):
        return (latitude + 90 * cells_per_degree) * F.lit(width).cast("long") + longitude + 180 * cells_per_degree + 1

    busy = stored(per_code.groupBy("cell_latitude", "cell_longitude").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest).select(
        number(F.col("cell_latitude"), F.col("cell_longitude")).alias("cell"), "cell_latitude", "cell_longitude"), "busy-cells")
    steps = F.array(*[F.lit(north * width + east).cast("long") for north, east in _NEIGHBOURS])
    near = busy.select(F.col("cell").alias("a"), F.explode(F.transform(steps, lambda step: F.col("cell") + step)).alias("b"))
    joined = components(near.join(busy.select(F.col("cell").alias("b")), "b"))
    spots = busy.join(joined, F.col("cell") == F.col("node"), "left").select(
        "cell_latitude", "cell_longitude", F.coalesce("component", "cell").alias("spot"))
    codes = per_code.join(spots, ["cell_latitude", "cell_longitude"]).groupBy("spot", "violation_code").agg(
        F.sum("n").alias("n"), F.min(F.struct("cell_latitude", "cell_longitude")).alias("first"))
    top = codes.groupBy("spot").agg(
        F.min("first").alias("first"), F.sum("n").alias("n_violations"),
        F.max(F.struct("n", (-F.col("violation_code")).alias("code"))).alias("top"))
    cells = spots.groupBy("spot").agg(F.count(F.lit(1)).alias("n_cells"))
    return top.join(cells, "spot").select(
        "first.cell_latitude", "first.cell_longitude", "n_cells", "n_violations", (-F.col("top.code")).alias("top_violation_code"))
