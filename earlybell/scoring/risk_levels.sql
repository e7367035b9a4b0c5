SELECT * FROM (VALUES ('CRITICAL', 4), ('HIGH', 3), ('MEDIUM', 2), ('LOW', 1)) levels(risk_level, severity)
