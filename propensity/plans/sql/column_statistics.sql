-- Descriptive statistics of one column {col} of {src} over its non-null values
-- (population variance; sample-adjusted skewness and kurtosis from moments).
SELECT '{col}' AS column_name,
       count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS nulls,
       n::BIGINT AS cnt, mn AS min, mx AS max, s AS sum, mean, uss, css, css / n AS var,
       sqrt(css / n) AS std, sqrt(css / n) / sqrt(n) AS ste,
       CASE WHEN mean <> 0 THEN 100 * sqrt(css / n) / mean END AS cv,
       CASE WHEN n > 2 AND css > 0 THEN (m3 / n) / pow(css / n, 1.5) * n * n / ((n - 1) * (n - 2)) END AS skew,
       CASE WHEN n > 3 AND css > 0 THEN (m4 / n) / pow(css / n, 2) * n * n * (n + 1) / ((n - 1) * (n - 2) * (n - 3))
                                    - 3.0 * (n - 1) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt
FROM {src},
     (SELECT count({col}) AS n, min({col})::DOUBLE AS mn, max({col})::DOUBLE AS mx, sum({col})::DOUBLE AS s,
             avg({col}) AS mean, sum({col}::DOUBLE * {col}) AS uss FROM {src}) a,
     (SELECT sum(pow({col} - (SELECT avg({col}) FROM {src}), 2)) AS css,
             sum(pow({col} - (SELECT avg({col}) FROM {src}), 3)) AS m3,
             sum(pow({col} - (SELECT avg({col}) FROM {src}), 4)) AS m4 FROM {src}) b
GROUP BY n, mn, mx, s, mean, uss, css, m3, m4
