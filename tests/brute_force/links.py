"""Reference implementations of link resolution and graph traversal."""

from collections import Counter, defaultdict
from functools import cache

import regex

from tests.brute_force.common import Record, trim
from tests.brute_force.pages import parse_infobox_parameters, writer_nationality


def extract_link_targets(text):
    return [
        trim(target)
        for target in regex.findall(r"\[\[([^\[\]|#]*)[^\[\]]*\]\]", text or "")
    ]


@cache
def boxed(tables):
    infoboxes = (
        (page, *parse_infobox_parameters(page.wikitext))
        for page in sorted(tables.dump_pages, key=lambda page: page.page_id)
    )
    return [
        Record(**vars(page), type=kind, pairs=pairs) for page, kind, pairs in infoboxes
    ]


def index_by_title(pages):
    return {page.title: page for page in pages if page.title is not None}


def get_infobox_link(page, name):
    return next(iter(extract_link_targets(dict(reversed(page.pairs)).get(name))), None)


def follow_chain(page, get_next):
    """Return the terminal page and hop count, or ``(None, None)`` if a cycle is detected."""
    visited = {page.page_id}
    while next_page := get_next(page):
        if next_page.page_id in visited:
            return None, None
        visited.add(next_page.page_id)
        page = next_page
    return page, len(visited) - 1


def resolve_titles_to_page_ids(tables):
    targets = {page_id: target for page_id, _, target, *_ in resolve_redirects(tables)}
    return {
        title: targets.get(page.page_id, page.page_id)
        for title, page in index_by_title(boxed(tables)).items()
    }


def extract_contributors(page):
    roles = {
        "author": "author",
        "authors": "author",
        "editor": "editor",
        "editors": "editor",
    }
    contributors = {
        (roles[name], target)
        for name, value in page.pairs
        if name in roles
        for target in extract_link_targets(value)
        if target
    }
    return contributors if page.type == "book" else set()


def resolve_redirects(tables):
    pages_by_title = index_by_title(boxed(tables))
    for page in boxed(tables):
        if page.redirect_to is not None:
            terminal, hops = follow_chain(
                page, lambda p: pages_by_title.get(p.redirect_to)
            )
            if terminal and terminal.redirect_to is None:
                yield page.page_id, "resolved", terminal.page_id, terminal.title, hops
            else:
                yield page.page_id, "broken" if terminal else "loop", None, None, None


def book_contributors(tables):
    ids_by_title = resolve_titles_to_page_ids(tables)
    writers = {row[0]: (row[0], row[2]) for row in writer_nationality(tables)}
    for page in boxed(tables):
        yield from (
            (
                page.page_id,
                role,
                name,
                *writers.get(ids_by_title.get(name), (None, None)),
            )
            for role, name in extract_contributors(page)
        )


def birthplace_countries(tables):
    pages_by_title = index_by_title(boxed(tables))
    for page in (page for page in boxed(tables) if page.type == "writer"):
        if (place := get_infobox_link(page, "birth_place")) not in pages_by_title:
            yield page.page_id, "no_link" if place is None else "broken", None, None
            continue
        terminal, hops = follow_chain(
            pages_by_title[place],
            lambda p: p.type != "country"
            and pages_by_title.get(get_infobox_link(p, "subdivision_name")),
        )
        if terminal and terminal.type == "country":
            yield page.page_id, "resolved", terminal.title, hops + 1
        else:
            yield page.page_id, "broken" if terminal else "loop", None, None


def book_series_order(tables):
    books = [page for page in boxed(tables) if page.type == "book"]
    books_by_title = index_by_title(books)
    predecessors = {
        book.page_id: books_by_title[title]
        for book in books
        if (title := get_infobox_link(book, "preceded_by")) in books_by_title
    }
    linked_ids = {*predecessors, *(book.page_id for book in predecessors.values())}
    chains = {
        b.page_id: follow_chain(b, lambda p: predecessors.get(p.page_id))
        for b in books
        if b.page_id in linked_ids
    }
    series_sizes = Counter(root.page_id for root, _ in chains.values() if root)
    for page_id, (root, hops) in chains.items():
        yield (
            (page_id, root.page_id, hops + 1, series_sizes[root.page_id], False)
            if root
            else (page_id, None, None, None, True)
        )


def coauthor_groups(tables):
    coauthors = defaultdict(set)
    for page in boxed(tables):
        contributors = {name for _, name in extract_contributors(page)}
        for person in contributors:
            coauthors[person] |= contributors - {person}
    unvisited = {person for person in coauthors if coauthors[person]}
    while unvisited:
        component = {min(unvisited)}
        while (
            frontier := set().union(*(coauthors[person] for person in component))
            - component
        ):
            component |= frontier
        unvisited -= component
        yield from (
            (person, min(component), len(component), len(coauthors[person]))
            for person in component
        )


def page_link_rank(tables):
    ids_by_title = resolve_titles_to_page_ids(tables)
    texts = {
        page.page_id: page.wikitext
        for page in tables.dump_pages
        if page.ns == 0 and page.redirect_to is None
    }
    edges = {
        node: {
            ids_by_title.get(t)
            for t in extract_link_targets(text)
            if ids_by_title.get(t) in texts
        }
        - {node}
        for node, text in texts.items()
    }
    ranks = {node: 1 / len(edges) for node in edges}
    for _ in range(20):
        dangling_mass, contributions = (
            sum(ranks[node] for node in edges if not edges[node]),
            Counter(),
        )
        for node, targets in edges.items():
            for target in targets:
                contributions[target] += ranks[node] / len(targets)
        ranks = {
            node: 0.15 / len(edges)
            + 0.85 * (contributions[node] + dangling_mass / len(edges))
            for node in edges
        }
    in_degree = Counter(target for targets in edges.values() for target in targets)
    return [(node, ranks[node], in_degree[node], len(edges[node])) for node in edges]
