SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM clean_ratings GROUP BY rating
