"""Parts of the desk replay."""

import datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pytest

from stayledger.operators import replay
from stayledger.streaming.desk import linked_to

TIME = datetime.datetime(2024, 5, 1, 12, 30, 0, 123456)


@pytest.mark.parametrize("values, kind", [
    ([2**62 + 1, None, -3], pa.int64()), ([TIME, None], pa.timestamp("us")), ([None, None], pa.int64()), ([], pa.int64()),
    ([Decimal("1.50"), None], pa.decimal128(10, 2)), ([True, None, False], pa.bool_()), (["a", None], pa.string())])
def test_columns_reach_the_fold_unchanged(values, kind):
    assert replay._values(pa.array(values, kind)) == values


def test_a_first_delivery_touches_rooms_of_stays_it_names(spark):
    stays = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "booking_id long, room_num long")
    log = spark.createDataFrame([(None, 1, 0), (40, 4, 0), (50, None, 0)], "room_num long, booking_id long, delivery int")
    rooms, bookings = linked_to(SimpleNamespace(booking=stays), log, 0)
    assert sorted(r[0] for r in rooms.collect()) == [10, 40, 50] and sorted(r[0] for r in bookings.collect()) == [1, 4]
