"""Dimension precedence rules on rows built here, odd rows included."""

from __future__ import annotations

from countyflow.plans import dimensions

SHAPES = "vintage int, STATE string, COUNTY string, NAME string, geometry string"


def test_county_dimension_precedence(spark):
    # Made-up county names and boundaries for the test.
    shapes = spark.createDataFrame(
        [
            (2010, "36", "029", "Old Name County, New York", "POLYGON ((0 0, 1 0, 1 1, 0 0))"),
            (2020, "36", "029", "New Name County, New York", None),
            (2010, "1", "1", "Unpadded County, Alabama", "POLYGON ((0 0, 2 0, 2 2, 0 0))"),
            (2010, "01", "001", "Padded County, Alabama", "POLYGON ((0 0, 3 0, 3 3, 0 0))"),
            (2010, "06", "111", "Gone Since 2010 County, California", None),
            (2020, "72", "001", "Territory Área, Puerto Rico", None),
        ],
        SHAPES,
    )
    dim = {r.county_fips: r for r in dimensions.county_dimension(shapes).collect()}
    assert set(dim) == {"36029", "01001", "06111", "72001"}
    assert dim["36029"].name == "New Name County, New York" and dim["36029"].geometry is None
    assert dim["01001"].name == "Padded County, Alabama"
    assert (dim["06111"].state, dim["06111"].county) == ("06", "111")
    lookup = {
        r.name: r.county_fips
        for r in dimensions.county_code_lookup(
            dimensions.county_dimension(shapes),
            ["New Name County, New York", "Old Name County, New York", "territory área, puerto rico", "Territory Área, Puerto Rico"],
        ).collect()
    }
    assert lookup == {
        "New Name County, New York": "36029",
        "Old Name County, New York": None,
        "territory área, puerto rico": None,
        "Territory Área, Puerto Rico": "72001",
    }


def test_state_dimension(spark):
    names = spark.createDataFrame(
        [("6", "California"), (" 36 ", "New York"), ("02", "Alaska"), ("11", "District of Columbia"), ("26", "MICHIGAN")],
        "STATE string, NAME string",
    )
    got = {r.state_fips: r.state_name for r in dimensions.state_dimension(names).collect()}
    assert got == {"06": "California", "36": "New York", "26": "MICHIGAN"}
