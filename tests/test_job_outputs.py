"""What the jobs leave behind: files and tables that a second run replaces or leaves as they are."""

from __future__ import annotations

from pathlib import Path

from vocalyst.plans import survey


def test_publication_replaces_the_table(spark, data_root, scratch_dir):
    table = str(scratch_dir / "published")
    small = survey.backlog_publish(spark, str(data_root / "sf0.001"), table).count()
    large = survey.backlog_publish(spark, str(data_root / "sf0.01"), table).count()
    assert 0 < small < large == survey.survey_backlog(spark, str(data_root / "sf0.01")).count()
