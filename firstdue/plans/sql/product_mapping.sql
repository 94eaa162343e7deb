-- Product names used by the retail feed, each with the family it belongs to.
FROM (VALUES
    ('PRESTAMO HIPOTECARIO', 'PRESTAMO HIPOTECARIO'),
    ('PRESTAMO HIPOTECARIO CREDIHOGAR', 'PRESTAMO HIPOTECARIO'),
    ('PRESTAMO DE AUTO/MOTO', 'PRESTAMO AUTO'),
    ('PRESTAMO AUTO', 'PRESTAMO AUTO'),
    ('PRESTAMO PERSONAL - VENTA DIGITAL', 'PRESTAMO PERSONAL'),
    ('PRESTAMO PERSONAL', 'PRESTAMO PERSONAL'),
    ('BACK TO BACK LOANS PERSONAL', 'PRESTAMO GARANTIZADO'),
    ('PRESTAMO GARANTIZADO', 'PRESTAMO GARANTIZADO'),
    ('PRESTAMO FINANCOMER', 'FINANCOMER'),
    ('FINANCOMER', 'FINANCOMER')
) AS aliases(alias, family)
