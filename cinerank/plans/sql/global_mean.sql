SELECT avg(rating) AS mean_rating, count(*) AS n_ratings FROM clean_ratings
