"""Reference co-star graph algorithms, using adjacency sets built from (actor, film) pairs."""

from __future__ import annotations

from collections import defaultdict


def films_by_person(credits):
    films = defaultdict(set)
    for person, film in credits:
        if person is not None:
            films[person].add(film)
    return films


def costars(credits):
    films = films_by_person(credits)
    cast_by_film = films_by_person(
        (film, actor) for actor in films for film in films[actor]
    )
    return {
        actor: set().union(*(cast_by_film[film] for film in films[actor])) - {actor}
        for actor in films
    }


def _shortest_path_lengths(graph, source):
    hops, queue = {source: 0}, [source]
    for actor in queue:
        for neighbour in graph[actor]:
            if neighbour not in hops:
                hops[neighbour] = hops[actor] + 1
                queue.append(neighbour)
    return hops


def frequent_collaborators(cast, directors, min_films):
    actors = films_by_person(cast)
    for kind, people in (
        ("actor_actor", actors),
        ("director_actor", films_by_person(directors)),
    ):
        for person_a, films_a in people.items():
            for person_b, films_b in actors.items():
                n_shared = len(films_a & films_b)
                if n_shared >= min_films and (
                    person_a < person_b if people is actors else person_a != person_b
                ):
                    yield {
                        "kind": kind,
                        "person_a": person_a,
                        "person_b": person_b,
                        "n_movies": n_shared,
                        "overlap": n_shared / len(films_a | films_b),
                    }


def cast_components(credits):
    graph = costars(credits)
    films = films_by_person(credits)
    visited = set()
    for root in sorted(graph):
        if root not in visited:
            members = _shortest_path_lengths(graph, root).keys()
            visited |= members
            stats = {
                "n_actors": len(members),
                "n_movies": len(set().union(*(films[actor] for actor in members))),
            }
            yield from (
                {"actor_id": actor, "component_id": root, **stats} for actor in members
            )


def actor_influence(credits):
    graph = {
        actor: neighbours
        for actor, neighbours in costars(credits).items()
        if neighbours
    }
    scores = {actor: 1 / len(graph) for actor in graph}
    for _ in range(20):
        scores = {
            actor: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[neighbour] / len(graph[neighbour]) for neighbour in graph[actor]
            )
            for actor in graph
        }
    return [
        {"actor_id": actor, "n_costars": len(graph[actor]), "score": scores[actor]}
        for actor in graph
    ]


def costar_distance(credits):
    graph = costars(credits)
    films = films_by_person(credits)
    source = min(films, key=lambda actor: (-len(films[actor]), actor), default=None)
    hops = _shortest_path_lengths(graph, source) if films else {}
    for actor, neighbours in graph.items():
        predecessors = [
            neighbour
            for neighbour in neighbours
            if actor in hops and hops[neighbour] == hops[actor] - 1
        ]
        yield {
            "actor_id": actor,
            "source_id": source,
            "hops": hops.get(actor),
            "via_actor_id": min(predecessors, default=None),
        }
