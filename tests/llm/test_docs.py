import re
from pathlib import Path

from tests.llm.corpus import make_documents_df, generate_text

GUIDE_PATH = Path(__file__).resolve().parents[2] / "docs" / "corpus.md"


def test_guide_example_runs(spark, token_ids):
    text = generate_text(0, 80)
    namespace = {
        "spark": spark,
        "docs": make_documents_df(spark, [(1, text), (2, text)]),
    }
    exec(
        re.search(r"```python\n(.*?)```", GUIDE_PATH.read_text(), re.DOTALL)[1],
        namespace,
    )
    assert namespace["sequences"].drop("ids").collect() == [
        (0, [1, 2], [len(token_ids(text)), 1])
    ]
