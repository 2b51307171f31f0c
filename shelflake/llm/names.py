"""Common given names by script and gender, plus honorifics and surname suffixes."""

# Names that are also common words, such as Will or Rose, are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Amelia Anna Barbara Birgit Brigitte Camille Carmen Catherine Charlotte Chloé
        Claire Claudia Cristina Elena Elizabeth Emily Emma Fatima Francesca Giulia Greta Hannah
        Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret
        Maria María Marie Marta Mary Monika Nancy Nathalie Olivia Patricia Paula Petra Priya Rachel
        Rebecca Sabine Sandra Sarah Sofia Sophie Susan Sylvie Ursula
        """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Alexander Andrew Anthony Antoine Antonio Brian Carlos Charles Christopher
        Daniel David Diego Edward Fernando François Friedrich George Giovanni Hans Henry Jacques
        James Javier John Jorge José Joseph Juan Jürgen Kevin Klaus Louis Luis Lukas Manuel Marco
        Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Pedro Peter Philippe Pierre Rahul
        Richard Robert Samuel Stefan Steven Thomas Timothy William Wolfgang
        """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
        """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей
        """.split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

HONORIFICS = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

# Gendered suffixes of Slavic and Greek surnames, which surrogates preserve.
GENDERED_ENDING = "(?:ова?|ева?|ина?|ский|ская|ος|ου|ης|ας|η|α|ova?|eva?|ski|ska)"

# Per script: its regex character class, and the consonants and vowels for synthetic names.
SCRIPTS = {
    "cyrillic": (r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу"),
    "greek": (r"\p{IsGreek}", "βγδζκλμνπρτφ", "αειο"),
    "latin": (r"\p{L}", "bdfgklmnprstv", "aeiou"),
}
