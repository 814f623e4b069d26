"""Seating customers in a two-level Chinese-restaurant franchise: a hierarchical Pitman-Yor model.

Every context is a restaurant and every occurrence of a word in it a customer, who eats that
word. Whoever opens a new table orders from the kitchen that all contexts share, where the order
counts as a customer in turn. Frequent combinations keep few tables for many customers; rare ones
lean on what the shared kitchen says about the word. All words of one *shard* are seated together.
Between shards only the number of tables in each restaurant matters, which is exchanged as totals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Shard:
    """Distinct pairs of a word and a context, ordered by word, with their customers."""

    word: np.ndarray           # number of the word within the shard
    context: np.ndarray
    customers: np.ndarray      # 0: the pair occurs only in texts that are not learnt from
    n_words: int


@dataclass
class Totals:
    """What all shards have in common: tables by context, and tables and customers of the kitchen."""

    tables: np.ndarray
    orders: float
    dishes: float


@dataclass
class Rules:
    """Settings of the model: discounts and strengths of contexts and kitchen, the customers of
    every context, and the size of the vocabulary with one place for all unknown words."""

    discount: float
    kitchen_discount: float
    customers: np.ndarray
    vocabulary: int
    strength: float = 1.0
    kitchen_strength: float = 1.0


def discount_of(once: float, twice: float) -> float:
    """The usual estimate from how many pairs occur once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def seat(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, strength: float, discount: float,
         rng: np.random.Generator, draws: int = 2) -> np.ndarray:
    """Draw the number of tables of each dish, given everyone else's seats.

    ``others`` is the number of the restaurant's tables with other dishes, ``chance`` the
    kitchen's probability of the dish. Customers sit down one after another (beyond the first 64
    in groups of a 64th). Among several seatings drawn this way one is taken in proportion to
    its weight, which makes up for the order of arrival.
    """
    order = np.argsort(-customers, kind="stable")
    order = order[:int((customers > 1).sum())]
    left, room, chance = customers[order], strength + discount * others[order], chance[order]
    falling = -left
    chosen, best = None, None
    for _ in range(draws):
        tables, weight, seated = np.ones(len(order)), np.zeros(len(order)), 1
        while seated and (n := int(np.searchsorted(falling, -seated))):      # dishes with customers still waiting
            t = tables[:n]
            new = (room[:n] + discount * t) * chance[:n]
            every = new + seated - discount * t
            group = max(1, seated // 64)
            if group == 1:
                tables[:n] += rng.random(n) * every < new
                weight[:n] += np.log(every)
            else:
                size = np.minimum(group, left[:n] - seated)
                tables[:n] += rng.binomial(size.astype(np.int64), np.minimum(new / every, 1))
                weight[:n] += size * np.log(every)
            seated += group
        score = weight + rng.gumbel(size=len(order))
        if chosen is None:
            chosen, best = tables, score
        else:
            better = score > best
            chosen, best = np.where(better, tables, chosen), np.where(better, score, best)
    out = (customers > 0).astype(np.float64)
    out[order] = chosen
    return out


def kitchen_chance(orders: np.ndarray, dishes: np.ndarray, totals: Totals, rules: Rules) -> np.ndarray:
    d, s = rules.kitchen_discount, rules.kitchen_strength
    return (orders - d * dishes + (s + d * totals.dishes) / rules.vocabulary) / (s + totals.orders)


def sample_seats(shard: Shard, totals: Totals, rules: Rules, seed: int, sweeps: int = 3, samples: int = 2) -> list[tuple[np.ndarray, np.ndarray]]:
    """Gibbs sweeps over a shard: the tables of each pair and each word's tables in the kitchen,
    after each of the last ``samples`` sweeps. Equal arguments give equal seats."""
    rng = np.random.default_rng(seed)
    tables = (shard.customers > 0).astype(np.float64)
    orders = np.bincount(shard.word, tables, shard.n_words)
    dishes = (orders > 0).astype(np.float64)
    kept = []
    for sweep in range(sweeps):
        chance = kitchen_chance(orders, dishes, totals, rules)
        others = np.maximum(totals.tables[shard.context] - tables, 0)
        tables = seat(shard.customers, others, chance[shard.word], rules.strength, rules.discount, rng)
        orders = np.bincount(shard.word, tables, shard.n_words)
        dishes = seat(orders, np.maximum(totals.dishes - dishes, 0), np.full(shard.n_words, 1 / rules.vocabulary),
                      rules.kitchen_strength, rules.kitchen_discount, rng)
        if sweep >= sweeps - samples:
            kept.append((tables, dishes))
    return kept


def probabilities(shard: Shard, seats: list[tuple[np.ndarray, np.ndarray]], totals: list[Totals], rules: Rules) -> np.ndarray:
    """The probability of each pair's word in its context, averaged over samples.

    With each sample's own totals, the probabilities of all words and the unknown one sum to 1.
    """
    mean = np.zeros(len(shard.word))
    for (tables, dishes), total in zip(seats, totals):
        chance = kitchen_chance(np.bincount(shard.word, tables, shard.n_words), dishes, total, rules)[shard.word]
        open_share = rules.strength + rules.discount * total.tables[shard.context]
        mean += (shard.customers - rules.discount * tables + open_share * chance) / (rules.strength + rules.customers[shard.context])
    return mean / len(seats)
