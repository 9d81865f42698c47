"""Table schemas for a text corpus."""

from tallyroom.spec import Field, Table

DOCUMENTS = Table(
    "documents",
    (
        Field("doc_id", "bigint"),
        Field("text", "string"),
        Field("lang", "string"),
        Field("source", "string"),
        Field("n_chars", "bigint"),
    ),
)
PAGES = Table(
    "pages",
    (Field("page_id", "bigint"), Field("url", "string"), Field("html", "string")),
)
BENCHMARK = Table("benchmark", (Field("item_id", "bigint"), Field("text", "string")))
LABELS = Table("labels", (Field("doc_id", "bigint"), Field("quality", "bigint")))
