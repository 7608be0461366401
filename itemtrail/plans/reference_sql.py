"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes, over the raw tables registered as views under their
own names, the same rows as the job of the same name in ``queries``. They are
independent formulations used to check the Spark plans.
"""

from __future__ import annotations

_RATING_ROWS = """
r AS (SELECT uid, iid, ts FROM ratings
      WHERE uid IS NOT NULL AND iid IS NOT NULL AND ts IS NOT NULL)"""

_PREVIOUS = """
p AS (SELECT uid, iid, ts,
             lag(iid) OVER w AS prev_iid, lag(ts) OVER w AS prev_ts
      FROM r WINDOW w AS (PARTITION BY uid ORDER BY ts, iid))"""

EDGE_COUNTS_SQL = f"""
WITH {_RATING_ROWS}, {_PREVIOUS}
SELECT prev_iid AS src, iid AS dst, count(*) AS weight
FROM p WHERE prev_iid IS NOT NULL AND ts - prev_ts < 1209600
GROUP BY prev_iid, iid
"""

PREVIOUS_INTERACTION_SQL = f"""
WITH {_RATING_ROWS}, {_PREVIOUS}
SELECT uid, iid, ts, prev_iid, prev_ts FROM p
"""

VALID_TRANSITIONS_SQL = f"""
WITH {_RATING_ROWS}, {_PREVIOUS}
SELECT uid, prev_iid AS src, iid AS dst, ts - prev_ts AS gap
FROM p WHERE prev_iid IS NOT NULL AND ts - prev_ts < 1209600
"""

POSITIVE_INTERACTIONS_SQL = """
SELECT uid, iid, ts FROM ratings WHERE rating IS NOT NULL AND rating >= 3.1
"""

SPLIT_BY_YEAR_SQL = """
SELECT uid, iid, ts, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year,
       CASE WHEN year(make_timestamp(ts * 1000000)) = 2000 THEN 'train' ELSE 'test' END AS split
FROM ratings WHERE rating IS NOT NULL AND rating >= 3.1 AND ts IS NOT NULL
"""

_TRAIN_ROWS = """
r AS (SELECT uid, iid, ts FROM ratings
      WHERE uid IS NOT NULL AND iid IS NOT NULL AND ts IS NOT NULL
        AND rating IS NOT NULL AND rating >= 3.1
        AND year(make_timestamp(ts * 1000000)) = 2000)"""

TRAIN_EDGES_SQL = f"""
WITH {_TRAIN_ROWS}, {_PREVIOUS}
SELECT prev_iid AS src, iid AS dst, count(*) AS weight
FROM p WHERE prev_iid IS NOT NULL AND ts - prev_ts < 1209600
GROUP BY prev_iid, iid
"""

NORMALIZE_INTERACTIONS_SQL = """
SELECT member_id AS uid, title_id AS iid,
       CAST(floor(epoch_us(watched_at) / 1000000) AS BIGINT) AS ts,
       event_id AS seq
FROM watch_events
"""

WATCH_EVENTS_GRAPH_SQL = """
WITH r AS (SELECT member_id AS uid, title_id AS iid,
                  CAST(floor(epoch_us(watched_at) / 1000000) AS BIGINT) AS ts, event_id AS seq
           FROM watch_events
           WHERE member_id IS NOT NULL AND title_id IS NOT NULL AND watched_at IS NOT NULL),
p AS (SELECT iid, ts, lag(iid) OVER w AS prev_iid, lag(ts) OVER w AS prev_ts
      FROM r WINDOW w AS (PARTITION BY uid ORDER BY ts, seq, iid))
SELECT prev_iid AS src, iid AS dst, count(*) AS weight
FROM p WHERE prev_iid IS NOT NULL AND ts - prev_ts < 1209600
GROUP BY prev_iid, iid
"""

# Parsed rows of the stored graph: well-formed literals only, last key wins.
_ADJACENCY = r"""
rows AS (SELECT row_number() OVER () AS row_id, iid, counter FROM adjacency_rows
         WHERE counter IS NOT NULL AND regexp_full_match(counter,
           '\s*\{(?:\s*(?:''[^'']*''|"[^"]*")\s*:\s*[0-9]+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*[0-9]+\s*)*,?)?\s*\}\s*')),
entries AS (SELECT row_id, iid,
                   regexp_extract_all(counter, '(''[^'']*''|"[^"]*")\s*:\s*([0-9]+)', 1) AS ks,
                   regexp_extract_all(counter, '(''[^'']*''|"[^"]*")\s*:\s*([0-9]+)', 2) AS vs
            FROM rows),
flat AS (SELECT row_id, iid, ks[i][2:-2] AS dst, CAST(vs[i] AS BIGINT) AS w, i AS pos
         FROM entries, range(1, len(ks) + 1) t(i)),
last_key AS (SELECT row_id, iid, dst, arg_max(w, pos) AS w FROM flat GROUP BY row_id, iid, dst),
edges AS (SELECT iid AS src, dst, sum(w)::BIGINT AS weight FROM last_key GROUP BY iid, dst),
indeg AS (SELECT dst AS iid, sum(weight)::BIGINT AS in_weight FROM edges GROUP BY dst)"""

READ_ADJACENCY_SQL = f"WITH {_ADJACENCY}\nSELECT src, dst, weight FROM edges"

WEIGHTED_IN_DEGREE_SQL = f"WITH {_ADJACENCY}\nSELECT iid, in_weight FROM indeg"

ITEM_UNIVERSE_SQL = f"""WITH {_ADJACENCY}
SELECT DISTINCT iid FROM (SELECT iid FROM rows UNION ALL SELECT dst FROM edges)
"""

ITEM_POPULARITY_SQL = f"""WITH {_ADJACENCY}
SELECT iid, in_weight, in_weight / sum(in_weight) OVER () AS prob
FROM indeg WHERE in_weight > 3
"""

PRUNE_RARE_ITEMS_SQL = f"""WITH {_ADJACENCY}
SELECT src, dst, weight FROM edges
WHERE src IN (SELECT iid FROM indeg WHERE in_weight > 3)
  AND dst IN (SELECT iid FROM indeg WHERE in_weight > 3)
"""

WALKABLE_ITEMS_SQL = f"""WITH {_ADJACENCY}
SELECT iid, row_number() OVER (ORDER BY iid) - 1 AS ordinal
FROM (SELECT DISTINCT iid FROM rows WHERE iid IN (SELECT iid FROM indeg WHERE in_weight > 3))
"""

TRANSITION_PROBABILITIES_SQL = f"""WITH {_ADJACENCY},
kept AS (SELECT src, dst, weight FROM edges
         WHERE src IN (SELECT iid FROM indeg WHERE in_weight > 3)
           AND dst IN (SELECT iid FROM indeg WHERE in_weight > 3))
SELECT src, dst, weight,
       weight / sum(weight) OVER (PARTITION BY src) AS prob,
       coalesce(sum(weight) OVER (PARTITION BY src ORDER BY dst
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cum_lo,
       sum(weight) OVER (PARTITION BY src ORDER BY dst
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cum_hi,
       sum(weight) OVER (PARTITION BY src)::BIGINT AS total
FROM kept
"""

DEAD_END_ITEMS_SQL = f"""WITH {_ADJACENCY},
alive AS (SELECT iid FROM indeg WHERE in_weight > 3),
kept AS (SELECT src FROM edges WHERE src IN (SELECT iid FROM alive) AND dst IN (SELECT iid FROM alive))
SELECT iid, CASE WHEN iid IN (SELECT iid FROM rows) THEN 'emptied' ELSE 'sink' END AS kind
FROM alive WHERE iid NOT IN (SELECT src FROM kept)
"""

_PAIRS = r"""
fields AS (SELECT list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
           FROM pair_lines),
pairs AS (SELECT f[1] AS src, f[2] AS dst, CAST(f[3] AS INTEGER) AS label FROM fields
          WHERE len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND f[3] IN ('0', '1'))"""

READ_PAIRS_SQL = f"WITH {_PAIRS}\nSELECT src, dst, label FROM pairs"

_WALKS = r"""
walks AS (SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS items
          FROM walk_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '')"""

WALK_VOCABULARY_SQL = f"""WITH {_WALKS}
SELECT iid, count(*) AS count FROM (SELECT unnest(items) AS iid FROM walks) GROUP BY iid
"""

SKIPGRAM_PAIRS_SQL = f"""WITH {_WALKS},
numbered AS (SELECT row_number() OVER () AS w, items FROM walks),
tokens AS (SELECT w, i, items[i] AS t FROM numbered, range(1, len(items) + 1) r(i))
SELECT a.t AS center, b.t AS context, count(*) AS pairs
FROM tokens a JOIN tokens b ON a.w = b.w AND b.i <> a.i AND abs(b.i - a.i) <= 7
GROUP BY a.t, b.t
"""

NOISE_DISTRIBUTION_SQL = f"""WITH {_WALKS},
vocab AS (SELECT DISTINCT unnest(items) AS iid FROM walks)
SELECT iid, 1.0 / count(*) OVER () AS prob FROM vocab
"""

# Stored vectors: usable rows (128 finite numbers), one per item, ambiguous items left out.
_VECTORS = """
valid AS (SELECT iid, vector FROM item_vectors
          WHERE vector IS NOT NULL AND len(vector) = 128
            AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))),
per_item AS (SELECT iid, min(vector) AS lo, max(vector) AS hi FROM valid GROUP BY iid),
vectors AS (SELECT iid, lo AS vector FROM per_item WHERE lo = hi),
nz AS (SELECT iid, CAST(vector AS DOUBLE[]) AS v FROM vectors
       WHERE NOT list_bool_and(list_transform(vector, lambda x: x = 0)))"""

LOAD_ITEM_VECTORS_SQL = f"WITH {_VECTORS}\nSELECT iid, vector FROM vectors"

NORMALIZE_VECTORS_SQL = f"""WITH {_VECTORS},
normed AS (SELECT iid, vector, sqrt(list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[]))) AS norm
           FROM vectors)
SELECT iid, norm,
       CASE WHEN norm > 0 THEN list_transform(vector, lambda x: CAST(CAST(x AS DOUBLE) / norm AS FLOAT)) END AS unit
FROM normed
"""

_SCORED = f"""{_PAIRS}, {_VECTORS},
scored AS (SELECT p.src, p.dst, p.label,
                  list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS cosine,
                  a.v IS NOT NULL AND b.v IS NOT NULL AS scorable
           FROM pairs p LEFT JOIN nz a ON a.iid = p.src LEFT JOIN nz b ON b.iid = p.dst)"""

PAIR_COSINE_SQL = f"WITH {_SCORED}\nSELECT src, dst, label, cosine FROM scored"

NULL_RATE_SQL = f"""WITH {_SCORED}
SELECT avg(CASE WHEN scorable THEN 0.0 ELSE 1.0 END) AS null_rate FROM scored
"""

_AUC = """
g AS (SELECT round(cosine, 12) AS cosine, sum(label) AS pos, sum(1 - label) AS neg FROM scored
      WHERE cosine IS NOT NULL GROUP BY 1),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY cosine ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM r)"""

ROC_AUC_SQL = f"WITH {_SCORED}, {_AUC}\nSELECT auc FROM auc"

EVALUATE_LINKS_SQL = f"""WITH {_SCORED}, {_AUC}
SELECT auc, (SELECT avg(CASE WHEN scorable THEN 0.0 ELSE 1.0 END) FROM scored) AS null_rate FROM auc
"""

_EXACT = f"""{_VECTORS},
scores AS (SELECT a.iid, b.iid AS neighbor,
                  round(list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))), 9) AS score
           FROM nz a JOIN nz b ON a.iid <> b.iid),
ranked AS (SELECT iid, neighbor, score,
                  row_number() OVER (PARTITION BY iid ORDER BY score DESC, neighbor) AS rank
           FROM scores)"""

EXACT_NEIGHBORS_SQL = f"""WITH {_EXACT}
SELECT iid, CAST(rank AS INTEGER) AS rank, neighbor, score FROM ranked WHERE rank <= 99
"""

NEIGHBOR_LISTS_SQL = f"""WITH {_EXACT}
SELECT nz.iid, coalesce(list(neighbor ORDER BY rank) FILTER (WHERE neighbor IS NOT NULL), []) AS items
FROM nz LEFT JOIN (SELECT * FROM ranked WHERE rank <= 99) t ON t.iid = nz.iid
GROUP BY nz.iid
"""

WRITE_PAIRS_SQL = READ_PAIRS_SQL

PARSE_RATING_LINES_SQL = r"""
WITH t AS (SELECT string_split(regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f FROM rating_lines)
SELECT f[1] AS uid, f[2] AS iid, CAST(trim(f[3]) AS INTEGER) AS rating, CAST(trim(f[4]) AS BIGINT) AS ts
FROM t
WHERE len(f) = 4
  AND regexp_full_match(f[3], '\s*[+-]?[0-9]+\s*') AND regexp_full_match(f[4], '\s*[+-]?[0-9]+\s*')
  AND TRY_CAST(trim(f[3]) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL
"""

WRITE_WALKS_SQL = f"WITH {_WALKS}\nSELECT array_to_string(items, ' ') AS line FROM walks"

PARSE_LOOKUP_REQUESTS_SQL = """
WITH b AS (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS j0 FROM lookup_requests),
c AS (SELECT request_id,
             CASE WHEN json_type(j0) = 'VARCHAR'
                  THEN CASE WHEN json_valid(j0 ->> '$') THEN j0 ->> '$' END
                  ELSE j0 END AS j
      FROM b),
t AS (SELECT request_id, j, json_type(j) AS jt, json_type(j, '$.item') AS it, json_type(j, '$.k') AS kt FROM c)
SELECT DISTINCT request_id,
       CASE WHEN it = 'VARCHAR' THEN j ->> '$.item' ELSE CAST(j -> '$.item' AS VARCHAR) END AS item,
       CASE WHEN kt IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.k' AS INTEGER) END AS k
FROM t
WHERE jt = 'OBJECT' AND it IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND (kt IS NULL OR kt = 'NULL' OR (kt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j ->> '$.k' AS INTEGER) IS NOT NULL))
"""

REFERENCE_SQL = {
    "edge_counts": EDGE_COUNTS_SQL,
    "previous_interaction": PREVIOUS_INTERACTION_SQL,
    "valid_transitions": VALID_TRANSITIONS_SQL,
    "positive_interactions": POSITIVE_INTERACTIONS_SQL,
    "split_by_year": SPLIT_BY_YEAR_SQL,
    "normalize_interactions": NORMALIZE_INTERACTIONS_SQL,
    "watch_events_graph": WATCH_EVENTS_GRAPH_SQL,
    "read_adjacency": READ_ADJACENCY_SQL,
    "weighted_in_degree": WEIGHTED_IN_DEGREE_SQL,
    "item_universe": ITEM_UNIVERSE_SQL,
    "item_popularity": ITEM_POPULARITY_SQL,
    "prune_rare_items": PRUNE_RARE_ITEMS_SQL,
    "walkable_items": WALKABLE_ITEMS_SQL,
    "transition_probabilities": TRANSITION_PROBABILITIES_SQL,
    "dead_end_items": DEAD_END_ITEMS_SQL,
    "read_pairs": READ_PAIRS_SQL,
    "load_item_vectors": LOAD_ITEM_VECTORS_SQL,
    "normalize_vectors": NORMALIZE_VECTORS_SQL,
    "pair_cosine": PAIR_COSINE_SQL,
    "parse_rating_lines": PARSE_RATING_LINES_SQL,
    "parse_lookup_requests": PARSE_LOOKUP_REQUESTS_SQL,
}
