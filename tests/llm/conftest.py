import os

import pytest
from pyspark.sql import functions as F

#: Made-up texts with the cases that real tables have now and then.
PASSAGE = " ".join(f"shared{i}" for i in range(70))
LINE = "This line stands at the foot of every page"
ODD_TEXTS = [
    None,
    "",
    " \n\t\n ",
    "one",
    "two words",
    " non breaking été \U0001f600 " * 30,
    "same words again " * 60,
    f"Intro one\n{LINE}\nmore\n  {LINE.upper()}  \r\nend",
    f"Intro two\n{LINE}",
    f"{LINE}\n{LINE}",
    "Released Under the MIT-License, version 2. Apache License, Version 2.0; CC BY NC and cc-by-nc",
    "under the mit under the mit license",
    "mail a.b+c@ex-ample.co.uk, x@@y.com @z.org q@r s@t.u. 1.2.3.4 999.1.1.1 1.2.3.4.5 0001.2.3.255 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111 call +49 (30) 123-456 789 or +1 2 3",
    " ".join(f"word{i % 997}x{i}" for i in range(30_000)),
    "a" * 50_000,
    f"Before it came {PASSAGE} and so on",
    f"Elsewhere we read {PASSAGE.replace('shared30 ', 'changed ')} which ends here",
]


@pytest.fixture(scope="session")
def documents(spark, tables):
    """The smallest documents table with odd rows, a repeated text and columns whose names jobs use themselves."""
    table = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text", "source")
    odd = [(10_000_000 + i, text, [None, "", "web"][i % 3]) for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[-4:])]
    rows = table.union(spark.createDataFrame(odd, table.schema))
    return rows.select("*", *(F.lit(1).alias(c) for c in ("size", "part", "n", "rules", "lines", "mix", "key"))).cache()


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def empty(documents):
    return documents.where("false")
