import os

from moodmill.operators import inspection
from moodmill.plans.tuning import model_version_flips
from moodmill.storage.model_store import ModelCatalog


def test_paginated_version_comparison_matches_single_scan(spark, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    single_scan_rows = sorted(model_version_flips(spark, data_dir).collect())

    original_load, page_sizes = ModelCatalog.load, []

    def load_spy(catalog, versions):
        page_sizes.append(len(versions))
        return original_load(catalog, versions)

    monkeypatch.setattr(ModelCatalog, "load", load_spy)
    monkeypatch.setattr(inspection, "VERSIONS_PER_SCAN", 6)
    assert sorted(model_version_flips(spark, data_dir).collect()) == single_scan_rows
    assert len(page_sizes) > 1 and max(page_sizes) <= 6
