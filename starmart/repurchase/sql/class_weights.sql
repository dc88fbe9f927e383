-- uses: labelled_examples
SELECT *, sum(train_rows) OVER () / nullif(count(*) FILTER (train_rows > 0) OVER () * train_rows, 0)
              AS weight
FROM (SELECT target_recompra_90d, count(*) - (count(*) + 3) // 4 AS train_rows,
             (count(*) + 3) // 4 AS test_rows
      FROM labelled_examples GROUP BY ALL)
