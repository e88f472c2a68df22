"""Tests that the documented job list stays in sync with the job registry."""

import re
from pathlib import Path

from martwright.plans.registry import JOBS


def test_docs_list_every_job_with_its_docstring():
    markdown = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    documented_jobs = dict(
        re.findall(r"^\| `(\w+)` \| (.+?) \|", markdown, re.MULTILINE)
    )
    assert documented_jobs == {name: job.__doc__ for name, job in JOBS.items()}
