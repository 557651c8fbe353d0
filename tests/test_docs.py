import re
from pathlib import Path

import numpy as np

from seriescast.plans.catalog import discover_jobs
from tests.helpers import make_series_frame, to_spark

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_readme_example_runs(spark):
    visitors = np.random.default_rng(6).poisson(200, 730)
    sales = to_spark(spark, make_series_frame("north", 3 * visitors, visitors=visitors))
    namespace = {"sales": sales.withColumnsRenamed({"name": "shop", "y": "revenue"})}
    exec(
        re.search(
            r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
        )[1],
        namespace,
    )
    assert [namespace[name].count() for name in ("days", "summary", "errors")] == [
        760,
        1,
        180,
    ]


def test_every_job_is_documented():
    text = (REPO_ROOT / "docs" / "jobs.md").read_text()
    assert [name for name in discover_jobs() if f"| `{name}` |" not in text] == []
