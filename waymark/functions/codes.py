"""Derive the department and coordinate reference system (CRS) from a French municipality code."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, column
from waymark.functions.lexical import lookup

COUNTRY = "FR"
MAINLAND_SRID = 2154

# EPSG codes of the overseas departments' coordinate systems. Department 975 has none.
OVERSEAS_SRIDS = {
    "971": 4559,
    "972": 4559,
    "973": 2972,
    "974": 2975,
    "976": 4471,
    "977": 4559,
    "978": 4559,
    "985": 4471,
}
DEPARTMENT_WITHOUT_SRID = "975"

# Valid bounds of each CRS, as (x_min, x_max, y_min, y_max). Corsica has its own bounding box.
SRID_BOXES = {
    2154: ((97038, 1084898, 6135116, 7112480), (1154228, 1244436, 6044556, 6237452)),
    4559: ((428749.41, 1079045.02, 1556673.78, 2058754.66),),
    2972: ((99415.20, 669342.50, 233683.27, 981936.72),),
    2975: ((-23344.18, 631069.19, 7256163.66, 7978390.98),),
    4471: ((357748.31, 685530.19, 8397670.97, 8746991.06),),
}


def is_overseas(code: ColumnOrName) -> Column:
    """Return whether a municipality or department code belongs to an overseas territory."""
    return F.substring(code, 1, 2).isin("97", "98")


def department_of(municipality_code: ColumnOrName) -> Column:
    """Extract the department code: the first two characters, or the first three if overseas."""
    return F.left(
        municipality_code, F.when(is_overseas(municipality_code), 3).otherwise(2)
    )


def srid_of(department_code: ColumnOrName) -> Column:
    """Return the EPSG code of the department's local CRS, or null if it has none."""
    srid = lookup(department_code, OVERSEAS_SRIDS, MAINLAND_SRID)
    return F.when(column(department_code) != DEPARTMENT_WITHOUT_SRID, srid)


def in_bounds(x: ColumnOrName, y: ColumnOrName, srid: ColumnOrName) -> Column:
    """Return whether the point is within the valid bounds of its CRS, or null if none are defined."""
    x, y, srid = column(x), column(y), column(srid)

    def in_any_box(boxes: tuple) -> Column:
        return reduce(or_, (x.between(*box[:2]) & y.between(*box[2:]) for box in boxes))

    return F.coalesce(
        *(F.when(srid == code, in_any_box(boxes)) for code, boxes in SRID_BOXES.items())
    )
