count(*) FILTER (label = 0 AND prediction = 0) AS cm00,
count(*) FILTER (label = 0 AND prediction = 4) AS cm04,
count(*) FILTER (label = 4 AND prediction = 0) AS cm40,
count(*) FILTER (label = 4 AND prediction = 4) AS cm44
