${tokens},
terms AS (SELECT text, normalized AS term FROM tokens WHERE fate = 'term')
