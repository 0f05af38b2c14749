"""The keyed first-of-day processor, driven directly with a stand-in for its state."""

import datetime as dt

import pandas as pd

from martflow.streaming.state import FirstOfDay


class FakeValue:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, v):
        self.value = v


def day_ms(day, second=0):
    return int(dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc).timestamp() * 1000) + second * 1000


def run(processor, state, ts_list, offsets=None):
    offsets = offsets or list(range(len(ts_list)))
    frame = pd.DataFrame({"ts": ts_list, "arrived_at": [0] * len(ts_list), "topic_partition": [0] * len(ts_list),
                          "topic_offset": offsets})
    processor.last_day = state
    return pd.concat(list(processor.handleInputRows(("u",), iter([frame]), None))).sort_values("topic_offset")


def test_first_of_day_across_batches():
    p, state = FirstOfDay(), FakeValue()
    out = run(p, state, [day_ms(1, 20), day_ms(1, 10)])
    assert out.sort_values("ts")["first_of_day"].tolist() == [1, 0]
    assert run(p, state, [day_ms(1, 30), day_ms(2, 5)])["first_of_day"].tolist() == [0, 1]
    # An earlier day arriving after a later one is not a first in a stream.
    assert run(p, state, [day_ms(1, 40)])["first_of_day"].tolist() == [0]


def test_rows_of_one_key_in_several_frames():
    p = FirstOfDay()
    p.last_day = FakeValue()
    frames = [pd.DataFrame({"ts": [t], "arrived_at": 0, "topic_partition": 0, "topic_offset": k})
              for k, t in enumerate([day_ms(2, 9), day_ms(1, 5), day_ms(2, 3), day_ms(1, 7)])]
    out = pd.concat(list(p.handleInputRows(("u",), iter(frames), None))).sort_values("topic_offset")
    assert out["first_of_day"].tolist() == [0, 1, 1, 0] and p.last_day.get()[0] == day_ms(2) // 86_400_000


def test_return_after_eight_days():
    p, state = FirstOfDay(back_after_days=8), FakeValue()
    assert run(p, state, [day_ms(1)])["is_back"].tolist() == [0]
    assert run(p, state, [day_ms(8)])["is_back"].tolist() == [0]
    assert run(p, state, [day_ms(16), day_ms(16, 60)])["is_back"].tolist() == [1, 0]
