"""Test HTML extraction: parsing, exact inference, gradients, and held-out synthetic pages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from farelake.llm.content_model import FRAME, STATES, ContentModel, sum_product
from farelake.llm.dom import parse_html
from farelake.llm.dom_features import Forest
from farelake.llm.extraction import (
    extract_main_text,
    fit_content_model,
    build_labelled_tree,
)
from tests.llm.support import get_physical_plan, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def page(seed, paragraphs=None):
    """Return a synthetic HTML page and its ground-truth main text."""
    rng = Random(seed)

    def random_words(max_words):
        return " ".join(generate_text(rng.random(), rng.randint(2, max_words)).split())

    title = random_words(6)
    body = [random_words(60) for _ in range(paragraphs or rng.randint(1, 8))]
    blocks = [f"<p>{text}</p>" for text in body]
    blocks.insert(
        rng.randint(0, len(blocks)), f"<div class=ad>{random_words(20)}</div>"
    )
    sections = [
        f"<nav><ul>{f'<li><a href=/>{random_words(2)}</a>' * 4}</ul></nav>",
        f"<div class=sidebar><p>{random_words(50)}</p></div>",
        f"<div id=comments>{''.join(f'<div><p>{random_words(70)}</div>' for _ in range(3))}</div>",
        f"<footer>{random_words(12)}</footer>",
    ]
    tag = rng.choice(["article", "div"])
    sections = [section for section in sections if rng.random() < 0.8]
    sections.insert(
        rng.randint(0, 2), f"<{tag}><h1>{title}</h1>{''.join(blocks)}</{tag}>"
    )
    return "".join(sections), "\n".join([title, *body])


def enumerate_assignments(parents, potentials):
    for states in product(STATES, repeat=len(parents)):
        parent_states = [FRAME if parent < 0 else states[parent] for parent in parents]
        indices = (range(len(parents)), parent_states, states)
        yield indices, np.exp(potentials[indices].sum())


@pytest.fixture(scope="module")
def model(spark):
    nav_pages = [
        (f"<nav>{'<li><a href=/>more</a>' * num_links}</nav>", "")
        for num_links in range(1, 9)
    ]
    rows = [*map(page, range(150)), *nav_pages, page(0), (None, None)]
    labelled_df = with_conflicting_columns(
        make_df(spark, rows, html="string", text="string"), "draw"
    )
    return fit_content_model(labelled_df, steps=300)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        ("e&amp;f &lt;i&gt; &#233;&nbsp;g", ["e&f <i> é g"]),
        (
            "<title>t</title><SCRIPT>'</p>'</script ><!-- <p>x --><p title='>'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p>a<svg><title>i</title></svg><span hidden>x<span>y</span>z</span>b",
            ["ab"],
        ),
        (
            "<div style='display: none'><div>x</div>y</div>a<div><button>z</div>b",
            ["a", "b"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        pytest.param("ok" + "<a b='" * 50_000, ["ok"], id="unclosed"),
        pytest.param(
            "\ufeffa&#" + "9" * 5000 + ";b", ["a\ufffdb"], id="endless number"
        ),
    ],
)
def test_parse_html_extracts_text_blocks(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


def test_inline_ad_is_separate_node_and_topic_classes_add_no_hints():
    nodes = parse_html("<div class='post tag-ads'>a<span class=adSlot>b</span></div>")
    assert [(node.text or node.tag, set(node.hints)) for node in nodes[1:]] == [
        ("div", {"content"}),
        ("a", set()),
        ("span", {"chrome"}),
        ("b", set()),
    ]


def test_sum_product_matches_brute_force_marginals():
    parents = [-1, 0, 1, 1, 0, 4]
    depths = [0, 1, 2, 2, 1, 2]
    potentials = np.random.default_rng(0).normal(size=(6, 3, 3))
    expected = np.zeros_like(potentials)
    for indices, weight in enumerate_assignments(parents, potentials):
        expected[indices] += weight
    actual = sum_product(
        Forest.of([parents] * 2, [depths] * 2), np.vstack([potentials] * 2)
    )
    assert np.allclose(actual, np.vstack([expected / expected[0].sum()] * 2))


def test_gradient_matches_finite_differences():
    tree = build_labelled_tree("menu<div>one<br>two</div>", "one\ntwo")
    rng = np.random.default_rng(0)
    initial_weights = ContentModel.fit([tree], steps=0).weights
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in initial_weights.items()
    }
    gradient = ContentModel(weights).gradient([tree])

    def compute_loss(name, delta):
        perturbed_model = ContentModel({**weights, name: weights[name] + delta})
        potentials = perturbed_model.potentials(tree.features)
        assignment_weights = {
            indices[2]: weight
            for indices, weight in enumerate_assignments(tree.parents, potentials)
        }
        return -np.log(
            assignment_weights[tuple(tree.states)] / sum(assignment_weights.values())
        )

    for name, value in weights.items():
        step = rng.normal(0, 1e-6, value.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert finite_difference == pytest.approx(
            (gradient[name] * step).sum(), rel=1e-3
        )


def test_held_out_pages_are_extracted_exactly(spark, model):
    rows = [page(seed) for seed in range(1000, 1060)]
    extracted_df = extract_main_text(
        make_df(spark, rows, html="string", wanted="string"), model
    )
    assert (
        sum(
            text == expected
            for text, expected in collect_sorted_rows(extracted_df, "text", "wanted")
        )
        >= 59
    )
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_extraction_handles_edge_case_pages(spark, model):
    html, text = page(2000, paragraphs=3000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<nav><a href=/>home</a></nav>"),
        (3, html),
        (3, html),
    ]
    rows.append((4, "<div>" * 5000))
    pages_df = with_conflicting_columns(
        make_df(spark, rows, page_id="bigint", html="string"), "text"
    )
    actual = collect_sorted_rows(extract_main_text(pages_df, model), "page_id", "text")
    assert actual == [(1, ""), (2, ""), (3, text), (3, text), (4, ""), (None, "")]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0), model)) == []
    with pytest.raises(ValueError):
        fit_content_model(pages_df.limit(0))
