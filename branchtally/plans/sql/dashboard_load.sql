-- uses: enriched_fact
SELECT *, ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
    'Noviembre', 'Diciembre'][month] AS month_name
FROM enriched_fact
