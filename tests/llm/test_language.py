import random
from collections import Counter
from itertools import groupby

from skyledger.llm import jobs, language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_edge_case_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

TRAINING_SAMPLES = [
    ("en", "the weather is fine and the night is clear, with a thin wind"),
    ("de", "das Wetter ist schön und die Nacht ist klar, mit schwachem Wind"),
    ("de", "das Wetter"),
    ("de", None),
    (None, "zzz zzz"),
]


def build_ngram_profile(text: str, size: int) -> list[str]:
    words = [
        f" {''.join(chars)} "
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ]
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def nearest(text: str, size: int) -> tuple[str, float]:
    def compute_rank_distance(candidate_lang):
        lang_profile = build_ngram_profile(
            " ".join(
                sample or ""
                for lang, sample in TRAINING_SAMPLES
                if lang == candidate_lang
            ),
            size,
        )
        return sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(doc_profile)
        )

    if not (doc_profile := build_ngram_profile(text or "", size)):
        return "und", 0.0
    best_lang = min(["de", "en"], key=compute_rank_distance)
    return best_lang, 1 - compute_rank_distance(best_lang) / (len(doc_profile) * size)


def test_predictions_match_reference_implementation_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 1000)
    profiles = language.learn_profiles(
        create_df(spark, TRAINING_SAMPLES, "lang string, text string"), size=60
    )
    predictions_df = language.identify_language(
        create_edge_case_docs_df(spark), profiles
    ).select("doc_id", "lang_pred", "score")
    assert_same_rows(
        predictions_df,
        [(doc_id, *nearest(text, 60)) for doc_id, text in make_edge_case_rows()],
    )


def test_ties_break_alphabetically_and_empty_profiles_yield_undetermined(spark):
    training_df = create_df(
        spark, [("b", "same"), ("a", "same")], "lang string, text string"
    )
    docs_df = create_docs_df(spark, ["same"])
    assert collect_rows(
        language.identify_language(docs_df, language.learn_profiles(training_df))
    ) == [(0, "same", "a", 1.0)]
    empty_profiles = language.learn_profiles(training_df.limit(0))
    assert collect_rows(language.identify_language(docs_df, empty_profiles)) == [
        (0, "same", "und", 0.0)
    ]
    assert language.identify_language(
        create_docs_df(spark, []), empty_profiles
    ).isEmpty()


def test_held_out_documents_are_identified(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = jobs.language_predictions(spark, data_dir).join(
        jobs.read_table(spark, data_dir), "doc_id"
    )
    is_correct = [
        prediction == label
        for prediction, label in collect_rows(
            predictions_df.filter("held_out").select("lang_pred", "lang")
        )
    ]
    assert len(is_correct) > 200 and sum(is_correct) > 0.98 * len(is_correct)


def test_filter_drops_only_documents_in_unknown_languages(spark, sample_dir):
    clean_df = jobs.read_table(spark, sample_dir).select("doc_id", "text", "lang")
    noise = "".join(random.Random(0).choices("qxzjkwvbgf0123456789+/", k=3000))
    unknown_lang_df = create_docs_df(
        spark, [*EDGE_CASE_TEXTS[:3], "1234 !?", "Это совсем другой язык.", noise]
    )
    docs_df = with_conflicting_columns(
        clean_df.unionByName(unknown_lang_df, allowMissingColumns=True)
    )
    assert_same_rows(
        language.keep_known_languages(docs_df, language.learn_profiles(docs_df)),
        with_conflicting_columns(clean_df),
    )
