"""Model and search reply payloads, and chat request bodies, as Column expressions.

Replies are parsed with Spark's JSON variant type, so a malformed or
truncated body becomes null instead of failing the job, and nothing leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kakeibo.functions.text import ustrip

MAX_TOKENS = 32000
DEFAULT_MODEL = "chat-model"
PROMPT_EVIDENCE_CHARS = 8000
PREVIEW_CHARS = 200
MAX_SEARCH_RESULTS = 3


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_value(body: Column | str) -> Column:
    """The body as a variant, null when it is not valid JSON."""
    return F.try_parse_json(_c(body))


def is_json_object(body: Column | str) -> Column:
    b = _c(body)
    return json_value(b).isNotNull() & b.rlike(r"^[ \t\n\r]*\{")


def completion_content(status: Column | str, body: Column | str) -> Column:
    """choices[0].message.content of a 200 reply when it is a string, else null. Unstripped."""
    v = json_value(body)
    content = F.try_variant_get(v, "$.choices[0].message.content", "variant")
    is_text = F.schema_of_variant(content) == "STRING"
    ok = (_c(status) == 200) & is_json_object(body) & F.coalesce(is_text, F.lit(False))
    return F.when(ok, F.try_variant_get(v, "$.choices[0].message.content", "string"))


def completion_outcome(status: Column | str, body: Column | str) -> Column:
    """'ok', 'http_error', 'bad_json' or 'no_choices' for a model reply."""
    return (
        F.when(completion_content(status, body).isNotNull(), "ok")
        .when(_c(status) != 200, "http_error")
        .when(json_value(body).isNull(), "bad_json")
        .otherwise("no_choices")
    )


def search_results(body: Column | str) -> Column:
    """Result contents in rank order; an element is null when its content is missing or null.

    Null when the body is not valid JSON or has no results array.
    """
    v = json_value(body)
    arr = F.try_variant_get(v, "$.results", "array<variant>")
    return F.transform(arr, lambda r: F.try_variant_get(r, "$.content", "string"))


def combine_evidence(results: Column | str, n: int = MAX_SEARCH_RESULTS) -> Column:
    """Each of the first n contents followed by one space; a null content adds only its space."""
    return F.array_join(F.transform(F.slice(_c(results), 1, n), lambda x: F.concat(F.coalesce(x, F.lit("")), F.lit(" "))), "")


def evidence_usable(status: Column | str, results: Column | str) -> Column:
    """A 200 reply with results whose combined text is not all whitespace."""
    r = _c(results)
    return F.coalesce(
        (_c(status) == 200) & r.isNotNull() & (F.size(r) > 0) & (ustrip(combine_evidence(r)) != ""),
        F.lit(False),
    )


def clip(text: Column | str, n: int) -> Column:
    """The first n code points."""
    return F.substring(_c(text), 1, n)


def labels_block(labels_text: Column | str) -> Column:
    """Candidate labels one per line, each prefixed with '- '."""
    return F.concat(F.lit("- "), F.replace(_c(labels_text), F.lit("\n"), F.lit("\n- ")))


def label_prompt(item: Column | str, labels_text: Column | str) -> Column:
    """Ask for exactly one label of the list for a merchant text; 'Other' is not allowed."""
    return F.concat(
        F.lit("Assign this card transaction to exactly one spending category.\nMerchant: "),
        _c(item),
        F.lit("\n\nAllowed categories:\n"),
        labels_block(labels_text),
        F.lit("\n\nAnswer with one category from the list, written exactly as listed, and nothing else. "
              "Never answer 'Other'."),
    )


def evidence_prompt(item: Column | str, labels_text: Column | str, evidence: Column | str) -> Column:
    """As label_prompt, with web search text; a new category may be proposed."""
    return F.concat(
        F.lit("Assign this card transaction to exactly one spending category.\nMerchant: "),
        _c(item),
        F.lit("\n\nKnown categories:\n"),
        labels_block(labels_text),
        F.lit("\n\nAnswer with one category in the same 'Name/Translation' style and nothing else. "
              "If none of the known categories fits, propose a new one based on the search results. "
              "Never answer 'Other'.\n\nSearch results:\n"),
        clip(evidence, PROMPT_EVIDENCE_CHARS),
    )


def advice_prompt(digest: Column | str, context: Column | str, language: str = "Chinese") -> Column:
    """Ask for spending patterns, a baseline choice, savings ideas and next statement's budget."""
    return F.concat(
        F.lit("You are a household budget adviser. Here is one card statement:\n\n"),
        _c(digest),
        F.lit("\n\nWhat the cardholder says about this period:\n"),
        F.coalesce(_c(context), F.lit("")),
        F.lit(
            "\n\nPlease answer in four parts:\n"
            "1. The spending patterns you see.\n"
            "2. Which earlier baseline to compare with: the last statement or the mean of the last three statements, and why.\n"
            "3. Concrete suggestions for saving money.\n"
            "4. A budget per category for the next statement.\n"
            f"Write the answer in {language}."
        ),
    )


def chat_request(prompt: Column | str, model: str = DEFAULT_MODEL, max_tokens: int = MAX_TOKENS) -> Column:
    """A chat-completion request body: one user message, not streamed."""
    return F.to_json(
        F.struct(
            F.lit(model).alias("model"),
            F.array(F.struct(F.lit("user").alias("role"), _c(prompt).alias("content"))).alias("messages"),
            F.lit(max_tokens).alias("max_tokens"),
            F.lit(False).alias("stream"),
        )
    )


def search_request(query: Column | str, max_results: int = MAX_SEARCH_RESULTS) -> Column:
    """A web-search request body for one merchant text, verbatim."""
    return F.to_json(F.struct(_c(query).alias("query"), F.lit(max_results).alias("max_results")))


def request_hash(request: Column | str) -> Column:
    return F.sha2(_c(request), 256)
