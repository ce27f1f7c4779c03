SELECT piece, tag, count(*) AS uses FROM pieces GROUP BY piece, tag
