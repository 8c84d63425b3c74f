-- The eight catalogue tables (and rejects) computed directly in SQL from the
-- raw response tables, as a WITH prelude for DuckDB. It states what the
-- Spark load stores, independently of how the load computes it.
-- {listing_cap} is a condition on pos that limits listed movies per year.
WITH RECURSIVE
listing_latest AS (
    SELECT url, year, page, results FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM listing_pages WHERE year BETWEEN 2010 AND 2021)
    WHERE rn = 1
),
listing_items AS (
    SELECT year, page, url, unnest(results) AS e, generate_subscripts(results, 1) AS i
    FROM listing_latest
),
listed_entries AS (
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY page, url, i) - 1 AS INTEGER) AS pos,
           e.imdb_id AS movie_id
    FROM listing_items WHERE e IS NOT NULL AND e.imdb_id IS NOT NULL
),
listed_capped AS (SELECT * FROM listed_entries WHERE {listing_cap}),
listed AS (
    SELECT movie_id, min(CAST(year AS BIGINT) * 1000000000 + pos) AS list_rank
    FROM listed_capped GROUP BY movie_id
),
movies_cur AS (
    SELECT movie_id, results FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC) AS rn FROM movie_details)
    WHERE rn = 1
),
credits_cur AS (
    SELECT movie_id, results FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC) AS rn FROM credit_lists)
    WHERE rn = 1
),
persons_cur AS (
    SELECT person_id, results FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY fetched_at DESC) AS rn FROM person_details)
    WHERE rn = 1
),
movie_checked AS (
    SELECT m.movie_id, m.results,
        CASE WHEN m.results IS NULL THEN 'null_results'
             WHEN m.results.rating IS NULL THEN 'null_rating'
             WHEN m.results.rating <= 6 THEN 'skip'
             WHEN m.results.gen IS NULL OR len(m.results.gen) = 0 THEN 'empty_genre'
             WHEN m.results.title IS NULL THEN 'null_title'
             WHEN length(m.results.title) > 255 THEN 'title_too_long' END AS reason
    FROM movies_cur m WHERE m.movie_id IN (SELECT movie_id FROM listed)
),
movie_data AS (
    SELECT movie_id, results.title AS title, results.gen[1].genre AS genre, results.year AS year,
           results.movie_length AS length, CAST(results.rating AS DECIMAL(3, 1)) AS rating
    FROM movie_checked WHERE reason IS NULL
),
credit_items AS (
    SELECT movie_id, CAST(generate_subscripts(results.roles, 1) - 1 AS INTEGER) AS pos,
           unnest(results.roles) AS c
    FROM credits_cur
),
credit_entries AS (
    SELECT movie_id, pos, c.role AS role, c.actor.imdb_id AS person_id FROM credit_items
),
actor_ids AS (
    SELECT DISTINCT person_id FROM credit_entries
    WHERE movie_id IN (SELECT movie_id FROM listed) AND pos < 8
      AND (role IS NULL OR role NOT IN ('Writer', 'Director')) AND person_id IS NOT NULL
),
director_ids AS (
    SELECT DISTINCT c.results.roles[1].actor.imdb_id AS director_id FROM credits_cur c
    WHERE c.movie_id IN (SELECT movie_id FROM listed)
      AND c.movie_id IN (SELECT movie_id FROM credit_entries WHERE pos < 3 AND role = 'Director')
      AND c.results.roles[1].actor.imdb_id IS NOT NULL
),
person_data AS (
    SELECT person_id FROM actor_ids UNION SELECT director_id FROM director_ids
),
actor_checked AS (
    SELECT a.person_id AS actor_id, p.results,
        CASE WHEN p.results IS NULL THEN 'null_results'
             WHEN p.results.name IS NULL THEN 'null_name'
             WHEN length(p.results.name) > 255 THEN 'name_too_long' END AS reason
    FROM actor_ids a JOIN persons_cur p ON p.person_id = a.person_id
),
actor_data AS (
    SELECT actor_id, results.name AS full_name,
        CASE WHEN length(results.birth_date) > 1 AND regexp_matches(substr(results.birth_date, 1, 4), '^[0-9]{4}$')
             THEN 2022 - CAST(substr(results.birth_date, 1, 4) AS INTEGER) END AS age
    FROM actor_checked WHERE reason IS NULL
),
director_checked AS (
    SELECT d.director_id, p.results,
        CASE WHEN p.results IS NULL THEN 'null_results'
             WHEN p.results.name IS NULL THEN 'null_name'
             WHEN length(p.results.name) > 255 THEN 'name_too_long' END AS reason
    FROM director_ids d JOIN persons_cur p ON p.person_id = d.director_id
),
director_data AS (
    SELECT director_id, results.name AS full_name FROM director_checked WHERE reason IS NULL
),
cast_checked AS (
    SELECT person_id, movie_id, pos, role,
        CASE WHEN length(role) > 255 THEN 'role_too_long' END AS reason
    FROM credit_entries
    WHERE movie_id IN (SELECT movie_id FROM movie_data) AND pos < 8
      AND (role IS NULL OR role <> 'Writer') AND person_id IS NOT NULL
      AND person_id IN (SELECT person_id FROM person_data)
),
movie_cast AS (
    SELECT person_id, movie_id, role FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id, movie_id ORDER BY pos) AS rn
        FROM cast_checked WHERE reason IS NULL)
    WHERE rn = 1
),
description_checked AS (
    SELECT movie_id, results.description AS description,
        CASE WHEN strlen(results.description) > 65535 THEN 'description_too_long' END AS reason
    FROM movies_cur WHERE movie_id IN (SELECT movie_id FROM movie_data)
),
movie_description AS (
    SELECT movie_id, description FROM description_checked WHERE reason IS NULL
),
pages_cur AS (
    SELECT url, movie_id, next, count, results FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM award_pages)
    WHERE rn = 1
),
walk(chain, url, step, visited) AS (
    SELECT url, url, 1, [url] FROM pages_cur WHERE NOT regexp_matches(url, '[?&]page=')
    UNION ALL
    SELECT w.chain, p2.url, w.step + 1, list_append(w.visited, p2.url)
    FROM walk w JOIN pages_cur p ON p.url = w.url JOIN pages_cur p2 ON p2.url = p.next
    WHERE NOT list_contains(w.visited, p2.url)
),
reached_pages AS (
    SELECT f.movie_id, w.chain, CAST(w.step AS INTEGER) AS page_no, f.count AS expected, p.results
    FROM walk w JOIN pages_cur f ON f.url = w.chain JOIN pages_cur p ON p.url = w.url
),
award_items AS (
    SELECT movie_id, page_no, expected, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos,
           unnest(results) AS e
    FROM reached_pages
),
award_entries AS (
    SELECT movie_id, page_no, pos, e.event_name AS event_name, e.award AS award, e.type AS outcome, expected
    FROM award_items
),
award_checked AS (
    SELECT a.*, l.list_rank,
        CASE WHEN a.award IS NULL THEN 'null_award'
             WHEN contains(lower(a.award), 'worst') THEN 'skip' END AS reason
    FROM award_entries a JOIN listed l ON l.movie_id = a.movie_id
    WHERE a.expected > 0
),
award_kept AS (SELECT * FROM award_checked WHERE reason IS NULL),
awards AS (
    SELECT CAST(row_number() OVER (ORDER BY first_rank, first_page, first_pos) - 1 AS BIGINT) AS award_id,
           event_name, award, outcome
    FROM (
        SELECT event_name, award, outcome,
               arg_min(list_rank, (list_rank, page_no, pos)) AS first_rank,
               arg_min(page_no, (list_rank, page_no, pos)) AS first_page,
               arg_min(pos, (list_rank, page_no, pos)) AS first_pos
        FROM award_kept GROUP BY event_name, award, outcome)
),
movies_awards AS (
    SELECT DISTINCT k.movie_id, w.award_id FROM award_kept k JOIN awards w
      ON k.event_name IS NOT DISTINCT FROM w.event_name
     AND k.award IS NOT DISTINCT FROM w.award
     AND k.outcome IS NOT DISTINCT FROM w.outcome
),
description_postings AS (
    SELECT DISTINCT token, movie_id FROM (
        SELECT movie_id, unnest({words_of_description}) AS token
        FROM movie_description WHERE description IS NOT NULL)
),
rejects AS (
    SELECT 'movie_data' AS target, movie_id AS id, reason FROM movie_checked WHERE reason IS NOT NULL AND reason <> 'skip'
    UNION ALL SELECT 'actor_data', actor_id, reason FROM actor_checked WHERE reason IS NOT NULL
    UNION ALL SELECT 'director_data', director_id, reason FROM director_checked WHERE reason IS NOT NULL
    UNION ALL SELECT 'movie_cast', movie_id, reason FROM cast_checked WHERE reason IS NOT NULL
    UNION ALL SELECT 'movie_description', movie_id, reason FROM description_checked WHERE reason IS NOT NULL
    UNION ALL SELECT 'awards', movie_id, reason FROM award_checked WHERE reason IS NOT NULL AND reason <> 'skip'
)
