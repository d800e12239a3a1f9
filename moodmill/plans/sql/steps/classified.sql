-- From `posts`: all of them `scored` by the default classifiers, and the labelled ones `tested`.
${default_models},
models AS (FROM default_models WHERE model != 'KM'),
${scored_by_versions},
tested AS (FROM scored WHERE label IN (0, 4))
