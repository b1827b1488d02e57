-- Top ten neighbours per item by similarity of owner-centred ratings.
WITH l AS (SELECT owner_id, item_key, arg_max(rating, (rated_ts, rating_id)) AS rating FROM owner_ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rating - avg(rating) OVER (PARTITION BY owner_id) AS c FROM l),
p AS (SELECT a.item_key AS i, b.item_key AS j, count(*) AS support, sum(a.c * b.c) AS num, sum(a.c * a.c) AS si, sum(b.c * b.c) AS sj
      FROM r a JOIN r b ON a.owner_id = b.owner_id AND a.item_key <> b.item_key GROUP BY 1, 2),
s AS (SELECT i, j, support, CASE WHEN sqrt(si * sj) > 0 THEN num / sqrt(si * sj) ELSE 0.0 END AS sim FROM p)
SELECT item_key, rank, other_item, sim, support FROM (
  SELECT i AS item_key, CAST(row_number() OVER (PARTITION BY i ORDER BY round(sim, 12) DESC, j) AS INTEGER) AS rank, j AS other_item, sim,
         CAST(support AS BIGINT) AS support FROM s) WHERE rank <= 10
