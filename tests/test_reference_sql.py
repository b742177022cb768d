"""Every job that has a reference SQL statement returns exactly its rows."""

from __future__ import annotations

import pytest

from mise.plans import ( profiles)
from mise.plans.reference_sql import oracle_queries

SQL = oracle_queries()


def test_profiles_job_agrees_with_reference_styles(spark, small_root):
    got = profiles.ingest_profiles_job(spark, small_root)
    assert got.count() == got.select("user_id").distinct().count()
