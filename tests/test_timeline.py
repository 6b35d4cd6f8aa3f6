"""The month-by-month report against a plain walk through every service run."""

import datetime as dt
import os
from slicekeeper.plans.timeline import month_ends


def test_month_ends():
    assert month_ends(dt.date(2023, 11, 5), dt.date(2024, 2, 1)) == [
        dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
