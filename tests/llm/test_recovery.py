"""Tests that results are unchanged when every task reading the corpus fails midway. Email addresses are synthetic."""

from random import Random

import pytest
from pyspark import TaskContext

from mirrorline.execution import materialize
from mirrorline.llm.exact_dedup import find_copies
from mirrorline.llm.jaccard import JaccardJoin
from mirrorline.llm.privacy import Sanitizer
from mirrorline.llm.queries import describe_pieces, predict_languages
from mirrorline.llm.sharding import shuffle_into_shards
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import to_multiset

JOBS = {
    "exact copies": find_copies,
    "near copies": JaccardJoin().groups,
    "languages": predict_languages,
    "personal data": lambda docs: Sanitizer()
    .sanitize(docs)
    .select("doc_id", "sanitized"),
    "packing": describe_pieces,
    "sharding": lambda docs: shuffle_into_shards(docs, 4, repeatable=True),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    texts = [f"{generate_text(rng, 50)} kim{n}@mail.example" for n in range(30)]
    df = create_documents_df(
        spark, [*texts, *texts[:10], *(f"{text} again" for text in texts[5:15])]
    )
    return materialize(df.selectExpr("*", "if(doc_id % 2 = 0, 'aa', 'zz') AS lang"))


@pytest.mark.parametrize("job", JOBS)
def test_task_retry_produces_same_rows(docs, tmp_path, job):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                (tmp_path / "lost").touch()
                raise OSError("The task is lost.")
            yield batch

    assert to_multiset(
        JOBS[job](docs.mapInArrow(fail_first_attempt, docs.schema))
    ) == to_multiset(JOBS[job](docs))
    assert (tmp_path / "lost").exists()
