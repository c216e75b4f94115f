import os
import time
from decimal import Decimal
from pathlib import Path

import pytest

from shoplens import build_session
from tests.support import make_shop, make_vector_rows


@pytest.fixture(scope="session")
def spark():
    # Spark collects timestamps as naive local datetimes, so use UTC to match the tests' expected values.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shoplens-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tiny_shop(spark, tmp_path_factory):
    """Build a minimal shop where item C is not in the catalog, and item Z and user 3 have zero vectors."""
    return make_shop(
        spark,
        str(tmp_path_factory.mktemp("shop")),
        customers=[
            {
                "customer_number": 1,
                "city": "Oslo",
                "country": "Norway ",
                "credit_limit": Decimal(0),
            }
        ],
        products=[
            dict(
                product_code="A",
                product_name="Ark",
                product_line="Ships",
                quantity_in_stock=13,
                msrp=Decimal("2.5"),
            ),
            dict(
                product_code="B",
                product_name="Bus",
                product_line="Cars",
                quantity_in_stock=0,
                msrp=Decimal(4),
            ),
        ],
        item_emb=make_vector_rows({"A": [1, 0], "B": [1, 1], "C": [0, 1], "Z": [0, 0]}),
        user_emb=make_vector_rows({1: [2, 0], 2: [0, 1], 3: [0, 0]}),
    )


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
