"""Forced-labour evidence of parcels; all names are made up for the tests."""
from landverdict.plans.pipeline import Pipeline


def test_stored_evidence_leaves_out_employer_lists(spark, sf001):
    assert "employers" not in Pipeline(spark, sf001).evidence.columns
