-- Counts and metrics of {pred} against {actual} over {src}; a zero denominator gives 0.
SELECT n, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(n, 0)::DOUBLE, 0) AS accuracy,
       coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall,
       coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE, 0) AS f1
FROM (SELECT count(*)::BIGINT AS n,
             count(*) FILTER (WHERE {actual} = 1 AND {pred} = 1)::BIGINT AS tp,
             count(*) FILTER (WHERE {actual} = 0 AND {pred} = 1)::BIGINT AS fp,
             count(*) FILTER (WHERE {actual} = 1 AND {pred} = 0)::BIGINT AS fn,
             count(*) FILTER (WHERE {actual} = 0 AND {pred} = 0)::BIGINT AS tn
      FROM {src})
