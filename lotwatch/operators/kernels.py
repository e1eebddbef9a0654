"""Vectorised kernels that the spatial operators run inside a task, on a single tile or partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.cluster import register_pickle_by_value

register_pickle_by_value(__name__)

# Sorting by ``u * LINE_STRIDE + v`` keeps the buildings of each lattice line contiguous and ordered.
LINE_STRIDE = 1 << 32

# Sentinel cost for a missing target. Distances can be added to it without overflow.
INFINITE_DISTANCE = 1 << 62


def sum_surroundings(tile: pa.Table, measures: Sequence[str], reach: int) -> pa.Table:
    """Return the tile's non-halo buildings, each with the sum of every measure within ``reach``."""
    keys = _pack_keys(tile)
    order = np.argsort(keys)
    values = np.column_stack([tile[name].to_numpy() for name in measures])[order]
    prefix_sums = np.vstack([np.zeros_like(values[:1]), values.cumsum(axis=0)])

    home_idx = order[tile["at_home"].to_numpy()[order]]
    sums = sum(
        prefix_sums[stop] - prefix_sums[start]
        for start, stop in _iter_neighbour_ranges(keys[home_idx], keys[order], reach)
    )
    result = tile.take(home_idx)
    for name, column in zip(measures, sums.T):
        result = result.append_column(f"{name}_around", pa.array(column, pa.int64()))
    return result


def count_before_and_after(
    tile: pa.Table, reach: int, ring_reach: int, days: int
) -> pa.Table:
    """Sum ``count`` over each site's near zone and outer ring, before and after the site's ``day``."""
    # Pack the keys so that each building's days sort contiguously, padded by a time window on both ends.
    coords = np.stack([tile[axis].to_numpy() for axis in ("u", "v", "day")])
    u, v, day = coords - coords.min(axis=1, keepdims=True)
    line_stride = v.max() + 2 * ring_reach + 1
    cell_stride = day.max() + 2 * days + 2
    keys = (u * line_stride + v) * cell_stride + day
    order = np.argsort(keys)
    prefix_sums = np.concatenate([[0], tile["count"].to_numpy()[order].cumsum()])

    site_idx = np.flatnonzero(tile["is_site"].to_numpy())
    offsets = np.mgrid[
        -ring_reach : ring_reach + 1, -ring_reach : ring_reach + 1
    ].reshape(2, -1)
    is_near = np.abs(offsets).max(axis=0) <= reach
    neighbour_keys = (
        keys[site_idx, None] + (offsets[0] * line_stride + offsets[1]) * cell_stride
    )
    boundary_sums = prefix_sums[
        keys[order].searchsorted(neighbour_keys[..., None] + [-days, 0, 1, days + 1])
    ]

    result = tile.take(site_idx)
    for zone, zone_mask in (("near", is_near), ("ring", ~is_near)):
        before, _, after = np.diff(boundary_sums[:, zone_mask].sum(axis=1)).T
        result = result.append_column(f"{zone}_before", pa.array(before))
        result = result.append_column(f"{zone}_after", pa.array(after))
    return result


def label_pieces(tile: pa.Table, reach: int) -> pa.Table:
    """Return one row per building and ``piece`` within ``reach``, with a null piece if there is none.

    A piece is a tile-local connected component of core buildings, labelled with its smallest building name.
    """
    tile = tile.sort_by("building")
    keys = _pack_keys(tile)
    is_core = tile["is_core"].to_numpy()
    core_idx = np.flatnonzero(is_core)
    core_idx = core_idx[np.argsort(keys[core_idx])]

    # A range spans at most twice the reach, so every core in it is connected to its first or last core.
    sources, targets = [], []
    for start, stop in _iter_neighbour_ranges(keys, keys[core_idx], reach):
        matched_idx = np.flatnonzero(stop > start)
        sources += [matched_idx, matched_idx]
        targets += [core_idx[start[matched_idx]], core_idx[stop[matched_idx] - 1]]
    adjacent = np.flatnonzero(np.diff(keys[core_idx]) <= reach)
    src = np.concatenate([*sources, core_idx[adjacent]])
    dst = np.concatenate([*targets, core_idx[adjacent + 1]])

    # Only core-to-core edges form components. Non-core buildings just record each component they border.
    is_core_edge = is_core[src]
    roots = _find_component_roots(len(tile), src[is_core_edge], dst[is_core_edge])
    border_idx, border_roots = np.divmod(
        np.unique(src[~is_core_edge] * len(tile) + roots[dst[~is_core_edge]]), len(tile)
    )
    isolated_idx = np.flatnonzero(np.bincount(src, minlength=len(tile)) == 0)

    root_idx = np.concatenate(
        [roots[core_idx], border_roots, np.full(len(isolated_idx), -1)]
    )
    labels = tile["building"].take(pa.array(root_idx, mask=root_idx < 0))
    return tile.take(
        np.concatenate([core_idx, border_idx, isolated_idx])
    ).append_column("piece", labels)


def find_nearest(strip: pa.Table) -> pa.Table:
    """Find the nearest target in another cell, and its distance, for each row with a null ``target``.

    Manhattan distance is separable, so the distance transform runs along the rows of a matrix and then
    along its columns. Costs are encoded as ``distance * len(targets) + rank`` to break ties by name.
    """
    is_target = pc.is_valid(strip["target"])
    queries = strip.filter(pc.invert(is_target))
    targets = strip.filter(is_target).sort_by("target")
    min_costs = np.full(len(queries), INFINITE_DISTANCE)
    cost_scale = max(len(targets), 1)
    if len(queries) and len(targets):
        y = queries["cell_y"].to_numpy()
        x = queries["cell_x"].to_numpy()
        target_y = targets["cell_y"].to_numpy()
        target_x = targets["cell_x"].to_numpy()
        # Clip targets outside the strip to the matrix edge, using the clipped distance as their initial cost.
        clipped_x = target_x.clip(x.min() - 1, x.max() + 1)
        rows = np.union1d(y, target_y)
        columns = np.union1d(x, clipped_x)

        cost_matrix = np.full((len(rows), len(columns)), INFINITE_DISTANCE)
        initial_costs = np.abs(target_x - clipped_x) * cost_scale + np.arange(
            cost_scale
        )
        np.minimum.at(
            cost_matrix,
            (rows.searchsorted(target_y), columns.searchsorted(clipped_x)),
            initial_costs,
        )
        same_row_costs = _min_cost_excluding_self(cost_matrix, columns * cost_scale)
        other_row_costs = _min_cost_excluding_self(
            np.minimum(cost_matrix, same_row_costs).T, rows * cost_scale
        ).T
        min_costs = np.minimum(same_row_costs, other_row_costs)[
            rows.searchsorted(y), columns.searchsorted(x)
        ]

    is_missing = min_costs >= INFINITE_DISTANCE // 2
    return (
        queries.select(["cell_y", "cell_x"])
        .append_column(
            "target",
            targets["target"].take(pa.array(min_costs % cost_scale, mask=is_missing)),
        )
        .append_column("distance", pa.array(min_costs // cost_scale, mask=is_missing))
    )


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each non-root ``node`` to ``root``, its smallest connected node."""
    if batches := [batch for batch in batches if len(batch)]:
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "root") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        roots = _find_component_roots(len(nodes), src, dst)
        non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_root_idx), "root": nodes.take(roots[non_root_idx])}
        )


def _pack_keys(tile: pa.Table) -> np.ndarray:
    return tile["u"].to_numpy() * LINE_STRIDE + tile["v"].to_numpy()


def _iter_neighbour_ranges(
    keys: np.ndarray, sorted_keys: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each nearby lattice line, yield the index ranges of ``sorted_keys`` within ``reach`` of each key."""
    for line_offset in range(-reach, reach + 1):
        shifted_keys = keys + line_offset * LINE_STRIDE
        yield sorted_keys.searchsorted(shifted_keys - reach), sorted_keys.searchsorted(
            shifted_keys + reach, "right"
        )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    parent = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def _min_cost_excluding_self(costs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each entry, return the minimum of cost plus distance over the other entries in its row."""
    min_costs = np.full_like(costs, INFINITE_DISTANCE)
    min_costs[:, 1:] = (
        np.minimum.accumulate(costs - positions, axis=1)[:, :-1] + positions[1:]
    )
    suffix_min = np.minimum.accumulate((costs + positions)[:, ::-1], axis=1)[:, ::-1]
    min_costs[:, :-1] = np.minimum(
        min_costs[:, :-1], suffix_min[:, 1:] - positions[:-1]
    )
    return min_costs
