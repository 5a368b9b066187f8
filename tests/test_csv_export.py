"""Per-symbol CSV exports read back exactly, in ascending date order."""

import os
import tempfile

import pytest

from tickwork.operators.features import feature_table
from tickwork.plans import bars


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_the_bar_export_can_be_repeated_at_one_location(spark, odd, tmp_path):
    location = str(tmp_path / "export")
    once = bars.bar_csv_export(spark, odd, location)
    again = bars.bar_csv_export(spark, odd, location)
    assert once.count() > 0 and _same(once, again)
