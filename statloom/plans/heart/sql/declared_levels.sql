SELECT node, len(levels) AS r, unnest(levels) AS level
FROM (VALUES
    ('age', ['young', 'old']),
    ('sex', ['female', 'male']),
    ('cp', ['no.chest.pain', 'chest.pain']),
    ('trestbps', ['less.than.130', 'more.than.130']),
    ('chol', ['normal', 'high', 'very.high']),
    ('fbs', ['normal', 'high']),
    ('thalach', ['less.than.120.bpm', 'more.than.120.bpm']),
    ('exang', ['no.angina', 'angina']),
    ('oldpeak', ['less.than.0.1.mV', '0.1..0.75.mV', 'more.than.0.75.mV']),
    ('slope', ['upsloping', 'flat', 'downsloping']),
    ('target', ['disease', 'not.disease'])
) nodes(node, levels)
