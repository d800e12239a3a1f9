-- From `terms`: their `hashes`, by MurmurHash3 x86 32-bit with seed 42.
hash_words AS (
    SELECT
        term,
        strlen(term) AS n_bytes,
        hex(encode(term)) || '00000000' AS digits,
        list_transform(range(n_bytes // 4 + 1), lambda i: (
            '0x' || substr(digits, 8 * i + 7, 2) || substr(digits, 8 * i + 5, 2)
            || substr(digits, 8 * i + 3, 2) || substr(digits, 8 * i + 1, 2)
        )::UBIGINT * 3432918353 % 4294967296) AS spread,
        list_transform(
            spread, lambda k: ((k << 15) % 4294967296 + (k >> 17)) * 461845907 % 4294967296
        ) AS words
    FROM (SELECT DISTINCT term FROM terms)
),
hash_bodies AS (
    SELECT
        term,
        xor(xor(list_reduce(
            list_prepend(42::UBIGINT, array_pop_back(words)),
            lambda h, k:
                (((xor(h, k) << 13) % 4294967296 + (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
        ), words[-1]), n_bytes::UBIGINT) AS body
    FROM hash_words
),
hashes AS (
    SELECT
        term,
        xor(body, body >> 16) * 2246822507 % 4294967296 AS mixed,
        xor(mixed, mixed >> 13) * 3266489909 % 4294967296 AS remixed,
        xor(remixed, remixed >> 16)::BIGINT AS code,
        (code % 262144)::INTEGER AS default_feature
    FROM hash_bodies
)
