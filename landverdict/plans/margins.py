"""Protection margins drawn around rivers and lakes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import buffer as B
from ..operators.spatial import spread

STATE_BOX = (-61.63, -18.04, -50.22, -7.34)


def margin_width_m():
    """Width in metres: lakes 30; rivers by stream order, 100 if it is unknown."""
    order = F.col("river_order")
    river = F.when(order >= 5, 30.0).when(order.isin(3, 4), 50.0).otherwise(100.0)
    return F.when(F.col("kind") == "LAKE", 30.0).otherwise(river)


def margin_zones(water_bodies: DataFrame, box: tuple = STATE_BOX) -> DataFrame:
    """Outline and area of the zone within the required width of each water body that meets the box.

    The surface of a lake belongs to its zone, and land counts once where a margin
    overlaps itself.  Rows whose text is neither a line nor a polygon are left out.
    """

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, areas, outlines = [], [], []
            for at, (text, width) in enumerate(zip(batch.column("wkt").to_pylist(), batch.column("app_width_m").to_pylist(), strict=True)):
                shape = B.parse_water(text)
                if shape is not None and B.meets_box(*shape, box):
                    area, polygons = B.margin(*shape, width)
                    kept.append(at)
                    areas.append(area)
                    outlines.append(B.to_wkt(polygons))
            rows = batch.drop_columns(["wkt"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(areas, pa.float64()), pa.array(outlines, pa.string())], [*rows.schema.names, "area_ha", "zone_wkt"])

    rows = spread(water_bodies.select("water_id", "kind", "river_order", margin_width_m().alias("app_width_m"), "wkt"))
    return rows.mapInArrow(draw, "water_id long, kind string, river_order long, app_width_m double, area_ha double, zone_wkt string")
