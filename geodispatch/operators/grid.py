"""A global grid of nearly square cells that turns distance searches into equi-joins."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from geodispatch.functions.geo import tile_index, is_valid_position
from geodispatch.functions.scalars import double

# Bounds on metres per degree of latitude, and per degree of longitude divided by cos(latitude).
MIN_METRES_PER_DEGREE = 110_500.0
MAX_METRES_PER_DEGREE = 111_700.0

# Cell id = row index * stride + column index. This stride supports cells as small as 5 cm.
_ROW_STRIDE = "1000000007L"
_MIN_CELL_SIZE_M = 0.05
# Refinement subdivides a cell into this many rows and columns.
_REFINEMENT_FACTOR = 4


@dataclass(frozen=True)
class Grid:
    """A grid of cells at most ``side_m`` high and wide, each subdivided into ``cuts`` by ``cuts`` subcells.

    The globe is divided into latitude bands, each with a number of cells proportional to its length.
    Cells therefore keep their size up to the poles, and bands wrap around the antimeridian.
    """

    side_m: float
    cuts: int = 1

    def __post_init__(self) -> None:
        if not self.side_m / self.cuts >= _MIN_CELL_SIZE_M:
            raise ValueError(
                f"A distance to search must be at least {_MIN_CELL_SIZE_M} m, but is {self.side_m}."
            )

    @property
    def half_diagonal_m(self) -> float:
        """An upper bound on the distance from a cell's :meth:`centre` to any point in the cell."""
        return self.side_m / self.cuts / math.sqrt(2)

    def cell(self, lat: str = "lat", lon: str = "lon") -> str:
        """Return a SQL expression for the id of the cell containing a position, which is null for invalid positions."""
        row = self._row(lat)
        column = f"floor(({lon} + 180) % 360 / 360 * {self._cells_in(row)})"
        return (
            f"if({is_valid_position(lat, lon)}, {row} * {_ROW_STRIDE} + {column}, NULL)"
        )

    def centre(self, cell: str = "cell") -> tuple[str, str]:
        """Return SQL expressions for the latitude and longitude of a cell's centre."""
        row, column = _decode_cell_id(cell)
        return (
            f"(({row} + 0.5D) * {self._row_degrees})",
            f"(({column} + 0.5D) / {self._cells_in(row)} * 360 - 180)",
        )

    def cover(
        self, df: DataFrame, radius_m: float, lat: str = "lat", lon: str = "lon"
    ) -> DataFrame:
        """Explode each row to every ``cell`` that may contain a point within ``radius_m`` of it.

        Rows with an invalid position are dropped.
        """
        return self.cover_box(
            df,
            expand_bounding_box(lat, lat, lon, lon, radius_m),
            is_valid_position(lat, lon),
        )

    def cover_box(
        self, df: DataFrame, bbox: tuple[str, str, str, str], is_valid: str = "true"
    ) -> DataFrame:
        """Explode each row matching ``is_valid`` to every ``cell`` that intersects ``bbox``, which may cross the antimeridian."""
        south, north, west, east = bbox
        row_indices = f"sequence({self._row(south)}, {self._row(north)})"
        first_column, last_column = (
            f"floor((_box_{side} + 180) / 360 * _cells)" for side in ("west", "east")
        )
        column_indices = f"sequence({first_column}, least({last_column}, {first_column} + _cells - 1))"
        cell_id = f"_row * {_ROW_STRIDE} + pmod(_place, _cells)"
        return (
            df.selectExpr("*", f"{west} AS _box_west", f"{east} AS _box_east")
            .selectExpr("*", f"explode(if({is_valid}, {row_indices}, NULL)) AS _row")
            .selectExpr("*", f"{self._cells_in('_row')} AS _cells")
            .selectExpr("*", f"explode({column_indices}) AS _place")
            .selectExpr(
                "* EXCEPT (_box_west, _box_east, _row, _cells, _place)",
                f"{cell_id} AS cell",
            )
        )

    @property
    def can_be_refined(self) -> bool:
        """Whether the :attr:`finer` grid would still meet the minimum cell size."""
        return self.side_m / self.cuts / _REFINEMENT_FACTOR >= _MIN_CELL_SIZE_M

    @property
    def finer(self) -> "Grid":
        """The grid at the next resolution, whose cells subdivide this grid's cells."""
        return replace(self, cuts=self.cuts * _REFINEMENT_FACTOR)

    def refine(self, df: DataFrame) -> DataFrame:
        """Explode each row from its ``cell`` to all of that cell's children in the :attr:`finer` grid."""
        offset = f"_part div {_REFINEMENT_FACTOR} * {_ROW_STRIDE} + _part % {_REFINEMENT_FACTOR}"
        subcells = df.selectExpr(
            "*", f"explode(sequence(0, {_REFINEMENT_FACTOR**2 - 1})) AS _part"
        )
        return subcells.selectExpr(
            "* EXCEPT (cell, _part)", f"cell * {_REFINEMENT_FACTOR} + {offset} AS cell"
        )

    @property
    def _row_degrees(self) -> str:
        return double(self.side_m / MAX_METRES_PER_DEGREE / self.cuts)

    def _row(self, lat: str) -> str:
        return f"floor({lat} / {self._row_degrees})"

    def _cells_in(self, row: str) -> str:
        band = row if self.cuts == 1 else f"floor({row} / {self.cuts})"
        band_degrees = double(self.side_m / MAX_METRES_PER_DEGREE)
        widest_lat = f"(abs({band} + 0.5D) - 0.5D) * {band_degrees}"
        return f"(greatest(ceil(360 * cos(radians({widest_lat})) / {band_degrees}), 1) * {self.cuts})"


def _decode_cell_id(cell: str) -> tuple[str, str]:
    column = f"pmod({cell}, {_ROW_STRIDE})"
    return f"(({cell} - {column}) div {_ROW_STRIDE})", column


def expand_bounding_box(
    south: str, north: str, west: str, east: str, margin_m: float
) -> tuple[str, str, str, str]:
    """Expand a bounding box, given in degrees, to contain every point within ``margin_m`` of it."""
    lat_margin = double(margin_m / MIN_METRES_PER_DEGREE)
    max_abs_lat = f"least(greatest(abs({south}), abs({north})) + {lat_margin}, 90)"
    lon_margin = f"least({lat_margin} / cos(radians({max_abs_lat})), 180)"
    return (
        f"greatest({south} - {lat_margin}, -90)",
        f"least({north} + {lat_margin}, 90)",
        f"({west} - {lon_margin})",
        f"({east} + {lon_margin})",
    )


def explode_to_tiles(
    df: DataFrame, radius_m: float, tiles_per_degree: int
) -> DataFrame:
    """Explode each row to every map tile ``cell_lat, cell_lon`` that may be within ``radius_m`` of it.

    Longitudes 180 and -180 coincide but have different tile indices, so that tile column is emitted under both.
    """
    south, north, west, east = (
        tile_index(side, tiles_per_degree)
        for side in expand_bounding_box("lat", "lat", "lon", "lon", radius_m)
    )
    max_lon_index = 180 * tiles_per_degree
    return (
        df.where(is_valid_position())
        .selectExpr("*", f"explode(sequence({south}, {north})) AS cell_lat")
        .selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + {2 * max_lon_index - 1}))) AS _unwrapped",
        )
        .selectExpr(
            "* EXCEPT (_unwrapped)",
            f"pmod(_unwrapped + {max_lon_index}, {2 * max_lon_index}) - {max_lon_index} AS _wrapped",
        )
        .selectExpr(
            "* EXCEPT (_wrapped)",
            f"explode(if(_wrapped = -{max_lon_index}, array(-{max_lon_index}, {max_lon_index}), array(_wrapped))) AS cell_lon",
        )
    )
