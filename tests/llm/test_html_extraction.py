import html
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from channelhouse.llm.decision_tree import Split, fit_tree
from channelhouse.llm.html_blocks import text_blocks
from channelhouse.llm.html_extraction import (
    extract_main_text,
    labeled_blocks,
    train_block_classifier,
)
from tests.llm.corpora import make_df, generate_text
from tests.support.rows import collect_unordered_rows, collect_values

LAYOUTS = {
    "tags": "<header><h1>{noise}</h1><nav>{links}</nav></header><main><article><header>"
    "<h1>{title}</h1></header>{body}<aside>{noise}</aside></article><section id=comments><article>"
    "<p>{noise}</p></article></section></main><form><p>{noise}</form><footer>{noise}</footer>",
    "classes": "<body class='has-sidebar'><div class=cookieBar>{noise}</div><div>{links}</div>"
    "<div class='post-body tag-ads'><h2>{title}</h2><p class=ad>{noise}{body}</div><div>{noise}"
    "</div><div class=comment-list><div class=content>{noise}</div></div>",
    "wrapped": "<form><div class=sidebar-left><div id=content><article><h1>{title}</h1>{body}<ul>"
    "<li>{links}<li>{links}</ul></article><div>{noise}</div></div></div></form><p>© Someone",
    "bare": "<div>{links}</div><div><h1>{title}</h1>{body}</div><div>{links}</div><p>© Someone",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(labeled_blocks(spark))


def run_extraction(spark, classifier, rows):
    return extract_main_text(
        make_df(spark, rows, ("page_id", "url", "html")), classifier
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;", ["<b> &amp; é😀"]),
        ("&copy &bogus; 1 < 2", ["© &bogus; 1 < 2"]),
        (
            "<title>t</title><script>x = '</p>'</script><style>p {}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<DIV title='a>b'>one</DIV></span></div>two<![odd]>", ["one", "two"]),
        (
            "<p hidden>no<p style='display: none'>no</p><svg/><noscript>no</noscript>yes",
            ["yes"],
        ),
        ("<table><tr><td>a<td>b</table><ul><li>c<li>d", ["a", "b", "c", "d"]),
    ],
)
def test_parses_html_into_text_blocks(markup, texts):
    assert [block.text for block in text_blocks(markup)] == texts


def test_tree_learns_conjunction_and_respects_max_depth():
    features = pd.DataFrame(
        {"noise": [1] * 5, "a": [0, 0, 2, 2, 2], "b": [0, 4, 0, 4, 4]}
    )
    labels = np.array([0, 0, 0, 1, 1])
    assert fit_tree(features, labels, 5) == Split(
        "a", 1, False, Split("b", 2, False, True)
    )
    assert fit_tree(features, labels, 1) == Split("a", 1, False, True)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_pages(spark, classifier, layout):
    rng = random.Random(layout)
    rows, expected = [], []
    for page_id in range(100):
        # Without semantic markup, only sufficiently long paragraphs can be classified as content.
        min_words = 20 if layout == "bare" else 1
        title, *paragraphs = generate_text(rng, 6), *(
            f"{generate_text(rng, rng.randint(min_words, 80))} <&>"
            for _ in range(rng.randint(1, 6))
        )
        page = LAYOUTS[layout].format(
            title=title,
            body="".join(
                f"<p>\n  {html.escape(paragraph)} </p>" for paragraph in paragraphs
            ),
            links=" ".join(
                f"<a href=/>{generate_text(rng, 1)}</a>"
                for _ in range(rng.randint(1, 9))
            ),
            noise=generate_text(rng, rng.randint(1, 60)),
        )
        rows.append((page_id, "", page))
        expected.append("\n".join([title, *paragraphs]))
    assert (
        collect_values(
            run_extraction(spark, classifier, rows).orderBy("page_id"), "text"
        )
        == expected
    )


def test_handles_edge_case_pages(spark, classifier):
    long_text = generate_text(random.Random(1), 200_000)
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", "<nav><a>only a menu</a></nav>", ""),
        (None, "u", "<article>é😀", "é😀"),
        (4, "u", "<article>twice</article>", "twice"),
        (4, "u", "<article>twice</article>", "twice"),
        (5, "u", "<main>" + "<div><b>" * 20_000 + long_text, long_text),
    ]
    result = run_extraction(spark, classifier, [case[:3] for case in cases])
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert (
        collect_unordered_rows(result, "page_id", "url", "text", "n_chars") == expected
    )
    assert run_extraction(spark, classifier, []).count() == 0


def test_classifier_without_labels_keeps_all_blocks(spark):
    untrained_classifier = train_block_classifier(labeled_blocks(spark).limit(0))
    assert collect_values(
        run_extraction(spark, untrained_classifier, [(1, "", "<nav>a</nav>b")]), "text"
    ) == ["a\nb"]
